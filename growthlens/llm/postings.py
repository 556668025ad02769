"""A positional inverted index with phrase and proximity search, using built-in Spark expressions.

The index is partitioned by document: each task writes the posting lists of its own documents,
sorted by term. Building it therefore needs no shuffle, and very frequent terms cause no skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from growthlens.llm.words import normalized_words
from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import Scratch, materialize
from growthlens.plans.tasks import spread
from growthlens.sources.outputs import write_table

# Appended to every document and never equal to a real word. Its position is the word count.
_END_SENTINEL = ""

# Position buckets are several matches wide, so that few postings are replicated to two buckets.
_MATCHES_PER_BUCKET = 4


def _hash_term(word: Column | str) -> Column:
    return xxhash64(word).alias("term")


@dataclass(frozen=True)
class PositionalIndex:
    """An index of persisted ``postings``: ``term`` (64-bit word hash), ``doc_id``, ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the ``normalized_words`` of all documents with a non-null id into a new folder.

        Pass a ``vocabulary`` with a ``word`` column to skip posting lists that no search will read.
        """
        words = array_append(normalized_words(col("text")), _END_SENTINEL)
        postings = (
            docs.filter(col("doc_id").isNotNull())
            .select("doc_id", posexplode(words).alias("position", "word"))
            .select(_hash_term("word"), "doc_id", "position")
        )
        if vocabulary is not None:
            sentinel_term = docs.sparkSession.range(1).select(
                _hash_term(lit(_END_SENTINEL))
            )
            indexed_terms = (
                vocabulary.select(_hash_term("word")).distinct().union(sentinel_term)
            )
            postings = postings.join(
                broadcast_if_small(indexed_terms), "term", "left_semi"
            )
        return cls(write_table(postings.sortWithinPartitions("term"), folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load a previously built index."""
        return cls(spark.read.parquet(folder))

    def lengths(self) -> DataFrame:
        """Return one row per document with ``doc_id`` and ``n_words``."""
        sentinels = self.postings.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
        return sentinels.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given by a unique ``phrase_id`` and ``words``.

        Each posting of a phrase's rarest word generates a candidate ``start``. A candidate matches
        if every other word has a posting within ``slop`` of its expected position. Returns
        phrase_id, doc_id, start, the phrase's ``length``, and ``drift``, the maximum displacement
        of any word: 0 for an exact match and positive for a proximity match.
        """
        rank, length = col("rank"), col("length")
        with Scratch(phrases.sparkSession) as scratch:
            terms, metrics = scratch.store_observing(
                self._rarest_first(phrases),
                size=count("*"),
                longest=F.max(length),
                proposed=F.sum(when(rank == 1, col("count"))),
            )
            longest = metrics["longest"] or 1
            num_candidates = metrics["proposed"] or 0

            def filter_terms(condition: Column) -> DataFrame:
                selected = terms.filter(condition).drop("rank", "count")
                return broadcast_if_small(selected, metrics["size"])

            candidates = self.postings.join(filter_terms(rank == 1), "term").select(
                "phrase_id",
                "doc_id",
                (col("position") - col("offset")).alias("start"),
                length,
            )
            # Only the second-rarest term's posting list is shuffled in full. A single-word phrase
            # is checked against its only term.
            second_terms = filter_terms(rank == least(length, lit(2)))
            second_postings = self.postings.join(second_terms, "term", "left_semi")
            pairs = _join_nearby_postings(
                candidates, second_postings, longest, slop, num_candidates
            )
            shortlist, shortlist_size = scratch.store_counting(
                _intersect_postings(pairs, second_terms, lit(1), slop)
            )

            # Restrict the longer posting lists to the spans of the remaining candidates.
            spans = broadcast_if_small(
                *scratch.store_counting(_compute_candidate_spans(shortlist, slop))
            )
            span_postings = (
                self.postings.join(spans, "doc_id")
                .filter(col("position").between(col("first"), col("last")))
                .drop("first", "last")
            )
            pairs = _join_nearby_postings(
                shortlist, span_postings, longest, slop, shortlist_size * longest
            )
            return materialize(
                _intersect_postings(pairs, filter_terms(lit(True)), length, slop)
            )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset``, corpus ``count`` and rarity ``rank``."""
        terms = phrases.select(
            "phrase_id",
            size("words").alias("length"),
            posexplode("words").alias("offset", "word"),
        ).select("phrase_id", "length", "offset", _hash_term("word"))
        query_terms = terms.select("term").distinct()
        num_terms = query_terms.count()
        query_postings = self.postings.join(
            broadcast_if_small(query_terms, num_terms), "term", "left_semi"
        )
        frequencies = broadcast_if_small(
            query_postings.groupBy("term").count(), num_terms
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        terms_with_counts = terms.join(frequencies, "term", "left")
        return terms_with_counts.withColumn("rank", row_number().over(rarity_window))


def _compute_candidate_spans(candidates: DataFrame, slop: int) -> DataFrame:
    """Return the ``first`` and ``last`` position that any candidate can match in each document."""
    return candidates.groupBy("doc_id").agg(
        (F.min("start") - slop).alias("first"),
        (F.max(col("start") + col("length") - 1) + slop).alias("last"),
    )


def _join_nearby_postings(
    candidates: DataFrame,
    postings: DataFrame,
    longest: int,
    slop: int,
    expected_pairs: int,
) -> DataFrame:
    """Range-join candidates to nearby postings, adding ``place``, the offset from ``start``.

    The join key is the document and the position bucket (``stretch``) in which the candidate
    starts. A posting is shuffled to a bucket once, however many candidates need it, and a long
    document is distributed over many tasks.
    """
    bucket_width = _MATCHES_PER_BUCKET * (longest + 2 * slop)
    position = col("position")
    join_keys = ["doc_id", "stretch"]
    earliest_start = position - (longest - 1) - slop
    latest_start = position + slop
    buckets = sequence(
        floor(earliest_start / bucket_width), floor(latest_start / bucket_width)
    )
    bucketed_candidates = candidates.withColumn(
        "stretch", floor(col("start") / bucket_width)
    )
    bucketed_postings = postings.withColumn("stretch", explode(buckets))
    # Both sides grow with the corpus, so neither is broadcast.
    return (
        spread(bucketed_candidates, join_keys, expected_pairs)
        .join(
            spread(bucketed_postings, join_keys, expected_pairs).hint("merge"),
            join_keys,
        )
        .withColumn("place", position - col("start"))
        .filter(col("place").between(-slop, col("length") - 1 + slop))
    )


def _intersect_postings(
    pairs: DataFrame, terms: DataFrame, required_count: Column, slop: int
) -> DataFrame:
    """Return the candidates for which ``required_count`` terms have a posting near their offset.

    A candidate's pairs are all in the same bucket, so the aggregation needs no extra shuffle.
    """
    group_keys = ["phrase_id", "doc_id", "start", "length", "stretch"]
    expected_terms = terms.select("phrase_id", "offset", col("term").alias("wanted"))
    drift = when(col("term") == col("wanted"), F.abs(col("place") - col("offset")))
    return (
        pairs.join(expected_terms, "phrase_id")
        .filter(drift <= slop)
        .groupBy(*group_keys, "offset")
        .agg(F.min(drift).alias("drift"))
        .groupBy(*group_keys)
        .agg(F.max("drift").alias("drift"), count("*").alias("found"))
        .filter(col("found") == required_count)
        .drop("stretch", "found")
    )
