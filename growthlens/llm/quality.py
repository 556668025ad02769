"""Byte-level document quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    substring,
    xxhash64,
)

from growthlens.llm.batches import iter_byte_batches, get_utf8_buffer
from growthlens.llm.byte_network import (
    CHUNK_BYTES,
    PADDING_TOKEN,
    Network,
    train_network,
)

# Chunks overlap by more than the filter width, so every filter window fits within some chunk.
_CHUNK_STRIDE = CHUNK_BYTES - 8
_CHUNKS_PER_EXAMPLE = 16
_CHUNKS_PER_BATCH = 2**12
_BATCH_BYTES = 2**22


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the byte tokens of the chunks at ``starts``, padded past the end of each text."""
    indices = starts[:, None] + np.arange(CHUNK_BYTES)
    tokens = data.take(indices, mode="clip") if len(data) else indices
    return np.where(indices < ends[:, None], tokens, np.int16(PADDING_TOKEN))


def _score_batch(batch: pa.Array, network: Network) -> np.ndarray:
    data, offsets = get_utf8_buffer(batch)
    last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    chunk_counts = -(-last_start // _CHUNK_STRIDE) + 1
    text_indices = np.repeat(np.arange(len(batch)), chunk_counts)
    chunk_indices = (
        np.arange(len(text_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[text_indices]
    )
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * _CHUNK_STRIDE, last_start[text_indices]
    )
    feature_sums = np.zeros((len(batch), len(network.output)))
    for batch_start in range(0, len(text_indices), _CHUNKS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        chunks = _extract_chunks(
            data, starts[batch_slice], offsets[text_indices[batch_slice] + 1]
        )
        np.add.at(feature_sums, text_indices[batch_slice], network.describe(chunks))
    return network.probability(feature_sums / chunk_counts[:, None]).round(6)


def quality_score(text: Column, network: Network) -> Column:
    """Return the probability that a text is good quality, rounded to six decimal places.

    The score uses the full text and no other input. Null is scored as an empty string.
    """

    @arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        batches = iter_byte_batches(texts, _BATCH_BYTES)
        return pa.array(
            np.concatenate([_score_batch(batch, network) for batch in batches])
        )

    return score_quality(text)


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    steps: int = 600,
    seed: int = 0,
) -> Network:
    """Train the classifier on ``labels``, which map doc_id to ``quality`` (1 good, 0 bad).

    Samples at most ``max_examples`` labelled documents by ID hash and takes 16 evenly spaced chunks
    from each, so an example is 2 KB regardless of the corpus. Null labels, labels with no matching
    document, and duplicate rows are ignored. Unless both classes are present, the network predicts
    the smoothed positive rate for every text, which is 0.5 if there are no examples.
    """
    sort_keys = xxhash64("doc_id", lit(seed)), "quality"
    valid_labels = (
        labels.select("doc_id", "quality").dropna().filter(col("quality").isin(0, 1))
    )
    sampled_labels = valid_labels.distinct().orderBy(*sort_keys).limit(max_examples)
    content = col("content")
    stride = greatest(length(content) - CHUNK_BYTES, lit(0)) / (_CHUNKS_PER_EXAMPLE - 1)
    chunks = [
        substring(content, F.round(stride * i).cast("int") + 1, CHUNK_BYTES)
        for i in range(_CHUNKS_PER_EXAMPLE)
    ]
    examples = (
        docs.select("doc_id", coalesce("text", lit("")).cast("binary").alias("content"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", array(*chunks).alias("chunks"))
        .distinct()
        .orderBy(*sort_keys, "chunks")
        .limit(max_examples)
        .toArrow()
    )
    data, offsets = get_utf8_buffer(
        examples["chunks"].combine_chunks().flatten().cast(pa.large_binary())
    )
    tokens = np.full((len(offsets) - 1, CHUNK_BYTES), PADDING_TOKEN, np.int16)
    tokens[np.arange(CHUNK_BYTES) < np.diff(offsets)[:, None]] = data
    inputs = tokens.reshape(-1, _CHUNKS_PER_EXAMPLE, CHUNK_BYTES)
    return train_network(
        inputs, examples["quality"].to_numpy().astype(np.float32), steps, seed
    )
