"""Detect benchmark contamination in training documents using built-in Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from growthlens.llm.postings import PositionalIndex
from growthlens.llm.words import normalized_words
from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import Scratch, materialize


@dataclass(frozen=True)
class BenchmarkOverlap:
    """The n-gram overlap between documents and a benchmark.

    ``matches`` has one row per occurrence of an item's n-gram: doc_id, item_id, the ``start`` word
    position, the ``length``, and the ``drift``, which is 0 for an exact match. ``lengths`` has
    doc_id and n_words for every document.
    """

    matches: DataFrame
    lengths: DataFrame

    def per_document(self, min_percent: int = 5) -> DataFrame:
        """Return each document's n_words and ``n_hit``, the number of words in exact matches.

        A document is ``contaminated`` if ``n_hit`` is positive and at least ``min_percent`` of its
        words. ``items`` lists the ids of items with an exact match, and ``near_items`` those with
        only proximity matches. Both are sorted string arrays.
        """
        is_exact = col("drift") == 0
        end = when(is_exact, col("start") + col("length"))
        preceding_rows = (
            Window.partitionBy("doc_id")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = greatest(
            end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
        )
        item_id = col("item_id").cast("string")
        hits = (
            self.matches.withColumn("newly_hit", newly_covered)
            .groupBy("doc_id")
            .agg(
                F.sum("newly_hit").alias("n_hit"),
                collect_set(when(is_exact, item_id)).alias("items"),
                collect_set(item_id).alias("all_items"),
            )
        )
        n_hit = coalesce("n_hit", lit(0))
        empty_array = array().cast("array<string>")
        near_items = array_except("all_items", "items")
        return self.lengths.join(hits, "doc_id", "left").select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
            sort_array(coalesce("items", empty_array)).alias("items"),
            sort_array(coalesce(near_items, empty_array)).alias("near_items"),
        )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams. Identical n-grams share a ``phrase_id`` across items."""
    items = benchmark.select("item_id", normalized_words(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        items.filter(size("words") > 0)
        .select("item_id", explode(array_distinct(ngrams)).alias("words"))
        .withColumn("phrase_id", xxhash64("words"))
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, slop: int = 1
) -> BenchmarkOverlap:
    """Index the documents and search them for every word n-gram of every benchmark item.

    An item shorter than ``window_words`` is treated as a single n-gram; a null or wordless item
    matches nothing. A proximity match allows words to be up to ``slop`` positions off. An item with
    a null id counts toward matched words but is not listed. A null text has no words. Rows with the
    same ``doc_id`` are treated as duplicates of one document, and rows with a null id are dropped.
    """
    with Scratch(docs.sparkSession) as scratch:
        ngrams, ngram_count = scratch.store_counting(
            _build_benchmark_ngrams(benchmark, window_words)
        )
        vocabulary = ngrams.select(explode("words").alias("word"))
        index = PositionalIndex.build(docs, scratch.new_folder(), vocabulary)
        phrase_matches = index.search(
            ngrams.select("phrase_id", "words").distinct(), slop
        )
        phrase_items = broadcast_if_small(
            ngrams.select("phrase_id", "item_id").distinct(), ngram_count
        )
        matches = phrase_matches.join(phrase_items, "phrase_id").select(
            "doc_id", "item_id", "start", "length", "drift"
        )
        return BenchmarkOverlap(materialize(matches), materialize(index.lengths()))
