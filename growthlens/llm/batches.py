"""Utilities for processing a task's Arrow batches in bounded memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_ASCII_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_WHITESPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
]


def iter_byte_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split texts into one or more batches of similar byte size, replacing nulls with "".

    A batch may exceed ``batch_bytes``, but by less than the size of its last text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    if len(texts) == 0 or end_offsets[-1] <= batch_bytes:
        yield texts
        return
    split_points = np.linspace(
        0, end_offsets[-1], -(-end_offsets[-1] // batch_bytes) + 1
    )[1:]
    for start, stop in pairwise(
        [0, *np.unique(np.searchsorted(end_offsets, split_points) + 1)]
    ):
        yield texts[start:stop]


def get_utf8_buffer(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of an ``iter_byte_batches`` batch and each text's offsets in them."""
    _, offsets_buffer, data = batch.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(batch) + 1, batch.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_after_words(batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever a space, tab or line break follows a non-whitespace character.

    Returns the tokens and each text's offsets into the token array. The split is lossless, and
    the tokens are zero-copy views of the input.
    """
    data, offsets = get_utf8_buffer(batch)
    split_points = (
        np.flatnonzero(_IS_ASCII_WHITESPACE[data[1:]] & (data[:-1] > 0x20)) + 1
    )
    suffixes = data[split_points - 2].astype(np.uint16) << 8 | data[split_points - 1]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_points[~np.isin(suffixes, _UNICODE_WHITESPACE_SUFFIXES)]] = True
    is_start[offsets] = True
    token_offsets = np.flatnonzero(is_start)
    tokens = pa.LargeStringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    )
    return tokens, np.searchsorted(token_offsets, offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The offsets must span all of ``values``."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each 64-bit hash using the SplitMix64 finalizer."""
    mixed = (hashes ^ values) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
