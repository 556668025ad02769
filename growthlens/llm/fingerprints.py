"""FracMinHash document sketches using built-in Spark expressions.

A fingerprint keeps every shingle hash in the lowest ``fraction`` of the hash range (Irber et al.,
2022). Unlike a fixed-size sketch, it grows with the text, and a given shingle is sampled either in
all texts or in none. It can therefore estimate containment between texts of very different sizes,
and the union of fingerprints is exactly the fingerprint of the combined shingles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from growthlens.llm.words import normalized_words

DEFAULT_SAMPLE_FRACTION = 1 / 8
_HASH_RANGE = 2**63


def _max_sampled_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(_HASH_RANGE * fraction) - 1


def fingerprint(
    text: Column, fraction: float = DEFAULT_SAMPLE_FRACTION, shingle_words: int = 5
) -> Column:
    """Return the sorted, distinct sampled shingle hashes of the full text's ``normalized_words``.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. The fingerprint
    is empty for a null or wordless text, and may be empty for a short one.
    """

    def fingerprint_words(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        sampled_hashes = sort_array(
            array_distinct(downsample_fingerprint(hashes, fraction))
        )
        return when(size(words) > 0, sampled_hashes).otherwise(
            array().cast("array<bigint>")
        )

    # Bind the words to a lambda argument so they are evaluated once rather than per shingle.
    return transform(array(normalized_words(text)), fingerprint_words)[0]


def downsample_fingerprint(hashes: Column, fraction: float) -> Column:
    """Downsample a fingerprint to a lower ``fraction`` without reprocessing the text."""
    return F.filter(hashes, lambda value: value <= _max_sampled_hash(fraction))


def merge(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of two texts' shingles."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of one text's shingles that occur in another, regardless of size.

    An empty ``query`` carries no evidence: it scores 1 if ``reference`` is also empty, otherwise 0.
    """
    overlap_ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Returns 1 if both fingerprints are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def to_hex_string(hashes: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return array_join(transform(hashes, lambda value: F.hex(value)), ",")


def merge_fingerprints(fingerprints: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the ``fingerprint`` column per group, returning one row per group and ``hash``.

    A merged fingerprint grows with its source, so it is returned as rows rather than one array.
    """
    return fingerprints.select(*by, explode("fingerprint").alias("hash")).distinct()


def estimate_containment(fingerprints: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate, per ``doc_id``, the fraction of shingles found in a ``merge_fingerprints`` corpus.

    ``containment`` is null for an empty fingerprint. Duplicate rows do not affect the result.
    """
    corpus_hashes = corpus.select("hash").distinct().withColumn("known", lit(True))
    doc_hashes = fingerprints.select(
        "doc_id", explode_outer("fingerprint").alias("hash")
    )
    overlap_ratio = try_divide(count("known"), count("hash"))
    return (
        doc_hashes.join(corpus_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(overlap_ratio.alias("containment"))
    )
