"""Jobs over the corpus tables. Each returns one row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    substr,
)

from growthlens.llm import mixing
from growthlens.llm.decontamination import find_benchmark_overlap
from growthlens.llm.jaccard import jaccard_join
from growthlens.llm.language_id import fit_language_identifier
from growthlens.llm.licenses import distinct_labels, scan_licenses
from growthlens.llm.quality import fit_quality_network, quality_score
from growthlens.llm.sharding import MAX_SHARD_BYTES, text_bytes, write_shards
from growthlens.llm.tables import read_corpus_table
from growthlens.llm.token_counts import token_count
from growthlens.plans.broadcast import broadcast_if_small
from growthlens.sources.outputs import new_run_folder

# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: matched words and matched items.

    A document is contaminated if at least 5% of its words match. ``n_near_items`` counts additional
    items that match only when words may be off by one position, e.g. after an insertion.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap = find_benchmark_overlap(
        _load_documents(spark, data_dir), benchmark
    ).per_document()
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join(_load_documents(spark, data_dir), spanning=True).classes()


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length ``limit``.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = _load_documents(spark, data_dir).select(
        "doc_id",
        text_bytes().alias("n_bytes"),
        token_count(spark, col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def build_default_targets(sizes: DataFrame) -> DataFrame:
    """Allocate 150% of the corpus's words with cyclic weights 5, 2, 1 and at most two passes."""
    weights = mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    return mixing.compute_source_targets(sizes, weights, total_share=1.5, max_passes=2)


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Report the words that the default mix samples from each document, and its source's target.

    ``placements`` lists the document's locations in the mix as ``shard:position``.
    """
    sizes = mixing.compute_document_sizes(_load_documents(spark, data_dir))
    targets = build_default_targets(sizes)
    placements = sort_array(collect_list(concat_ws(":", "shard", "position")))
    sampled = (
        mixing.plan_mix(sizes, targets, seed=seed)
        .groupBy("doc_id")
        .agg(
            F.sum("size").alias("taken"),
            array_join(placements, ",").alias("placements"),
        )
    )
    documents = sizes.join(sampled, "doc_id", "left").fillna(
        {"taken": 0, "placements": ""}
    )
    return mixing.join_on_source(documents, broadcast_if_small(targets)).select(
        "doc_id", "size", "source_size", "target", "taken", "placements"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Trains on two thirds; the rest is marked ``held_out``."""
    docs = _load_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def learned_quality(spark: SparkSession, data_dir: str) -> Column:
    """Train the quality network on 80% of the labels and return its score column for ``text``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return quality_score(
        col("text"), fit_quality_network(_load_documents(spark, data_dir), labels)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality. ``held_out`` rows are excluded from training."""
    scores = _load_documents(spark, data_dir).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        learned_quality(spark, data_dir).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = MAX_SHARD_BYTES,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as size-bounded shards and return a manifest of the written documents.

    Writes two tables: ``documents``, partitioned by shard, and ``shards``.
    """
    output_path = out_dir or new_run_folder(spark, "shards")
    written_docs, shards = write_shards(
        _load_documents(spark, data_dir), output_path, max_bytes
    )
    manifest = written_docs.select(
        "doc_id",
        "shard",
        text_bytes().alias("n_bytes"),
        sha2("text", 256).alias("text_sha256"),
    )
    shard_metadata = broadcast_if_small(shards).select(
        "shard",
        col("depth").alias("local_depth"),
        substr(F.bin("shard"), lit(2)).alias("hash_prefix"),
        col("n_bytes").alias("shard_bytes"),
        "oversized",
    )
    return manifest.join(shard_metadata, "shard").select(
        *manifest.columns, *shard_metadata.columns[1:]
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document.

    The base columns describe plain mentions of the MIT, Apache and GPL licenses, including those
    suppressed by a better match. ``labels`` is the union of their labels and the
    ``resolved_labels`` that remain after suppression.
    """
    mentions = F.filter("detections", lambda detection: detection["tier"] == "mention")
    all_labels = sort_array(array_union(distinct_labels(mentions), "labels"))
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        array_join(distinct_labels(mentions), ",").alias("base_labels"),
        array_join(all_labels, ",").alias("labels"),
        "score",
        array_join("labels", ",").alias("resolved_labels"),
    )
