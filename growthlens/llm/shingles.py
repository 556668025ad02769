"""Compute a text's set of word shingles as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from growthlens.llm.batches import iter_byte_batches, combine_hashes, segment_sums

_BATCH_BYTES = 2**20
_SHINGLE_SET_SCHEMA = "size int, digest long, check long, shingles array<bigint>"


def _hash_words(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in order, and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch))
    words = word_lists.values.cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_counts = segment_sums(is_word.astype(np.int64), word_lists.offsets.to_numpy())
    return hashes[encoded.indices.to_numpy()[is_word]], np.append(
        0, np.cumsum(word_counts)
    )


def _iter_distinct_shingles(batch: pa.Array, width: int) -> Iterator[np.ndarray]:
    word_hashes, offsets = _hash_words(batch)
    # Pad each text so that one with fewer than ``width`` words still yields a full shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = combine_hashes(hashes, padded[shift : shift + len(hashes)])
    for i, (start, stop) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + i * (width - 1)
        count = max(stop - start - width + 1, stop > start)
        sorted_hashes = np.sort(hashes[padded_start : padded_start + count])
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first]


def _build_shingle_sets(
    batch: pa.Array, width: int, sample_fraction: float
) -> pa.StructArray:
    shingle_sets = list(_iter_distinct_shingles(batch, width))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    sampled_sets = [
        hashes[hashes >> np.uint64(32) < sample_fraction * 2**32]
        for hashes in shingle_sets
    ]
    offsets = np.cumsum([0, *map(len, sampled_sets)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *sampled_sets]).view(np.int64)
    columns = {
        "size": pa.array(map(len, shingle_sets), pa.int32()),
        "digest": digests[0::2],
        "check": digests[1::2],
        "shingles": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.record_batch(columns).to_struct_array()


def shingle_set(text: Column, width: int, sample_fraction: float = 1) -> Column:
    """Return a struct describing a text's set of distinct ``width``-word shingles.

    It holds the set's ``size``, its 128-bit hash split into ``digest`` and ``check``, and
    ``shingles``, the shingle hashes in the lowest ``sample_fraction`` of the hash range.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words yields one shingle, and a null or blank text yields none.
    """

    @arrow_udf(_SHINGLE_SET_SCHEMA)
    def hash_shingles(texts: pa.Array) -> pa.Array:
        batches = iter_byte_batches(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [_build_shingle_sets(batch, width, sample_fraction) for batch in batches]
        )

    return hash_shingles(text)
