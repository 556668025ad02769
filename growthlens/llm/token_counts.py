"""Count tokens with a given tokenizer. Python workers return only counts, never token IDs."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from growthlens.llm.batches import iter_byte_batches, segment_sums, split_after_words

Encoder = Callable[[list[str]], list]

# Chunks are deduplicated within batches of this many bytes before they are encoded.
_SHARED_BYTES = 2**24


def _load_hf_tokenizer(vocabulary: bytes) -> Encoder:
    # Disable tokenizer parallelism, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _load_sentencepiece_model(vocabulary: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: processor.encode(texts, num_threads=1)


_LOADERS = {".json": _load_hf_tokenizer, ".model": _load_sentencepiece_model}


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether text can be split at the end of a word without changing its tokenization.

    This holds for the standard byte-level pre-tokenizer regex: it has no lookbehind, and no match
    extends from non-whitespace into whitespace.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(char.isspace() for char in token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _count_tokens_unsplit(
    texts: pa.Array, encode: Encoder, batch_bytes: int
) -> np.ndarray:
    batches = iter_byte_batches(texts, batch_bytes)
    lengths = (len(tokens) for batch in batches for tokens in encode(batch.to_pylist()))
    return np.fromiter(lengths, np.int64, len(texts))


def _count_tokens_chunked(
    texts: pa.Array, encode: Encoder, batch_bytes: int
) -> np.ndarray:
    counts = []
    for batch in iter_byte_batches(texts, _SHARED_BYTES):
        chunks, offsets = split_after_words(batch)
        dict_encoded = chunks.dictionary_encode()
        lengths = _count_tokens_unsplit(dict_encoded.dictionary, encode, batch_bytes)
        counts.append(segment_sums(lengths[dict_encoded.indices.to_numpy()], offsets))
    return np.concatenate(counts)


def token_count(
    spark: SparkSession, text: Column, tokenizer_file: str, batch_bytes: int = 2**16
) -> Column:
    """Count the tokens in the full text without adding special tokens; 0 for null or empty text.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model`` file on
    the driver. The encoder receives batches of about ``batch_bytes``, regardless of row length.

    For byte-level BPE, texts are chunked at word boundaries, which does not change their tokens.
    This keeps memory use low for long texts and encodes duplicate chunks only once. Other
    tokenizers may depend on context across those boundaries, so they receive each text unsplit.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"a tokenizer file ends in one of {sorted(_LOADERS)}, unlike {path.name}"
        )
    load_encoder = _LOADERS[path.suffix]
    content = path.read_bytes()
    can_split = path.suffix == ".json" and _can_split_at_word_boundaries(
        json.loads(content)
    )
    count_fn = _count_tokens_chunked if can_split else _count_tokens_unsplit
    vocabulary = spark.sparkContext.broadcast(content)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(vocabulary.value)
        for texts in batches:
            yield pa.array(count_fn(texts, encode, batch_bytes))

    return count_tokens(text)
