"""Mix sources to target weights, producing shards that are each an unbiased sample of the mix.

Each source's documents are permuted once per pass over the source, and the prefix that meets its
target is split into blocks of roughly equal word count. A binary tree over the shards then
allocates these exact block quotas: each node samples its left half from a multivariate
hypergeometric distribution (Sanders et al., "Efficient Parallel Random Sampling", 2018). Shards
receive disjoint blocks, in the proportions that a global shuffle of all blocks would give them, and
are shuffled locally. Planning uses only ids and sizes; text is shuffled only in ``apply_mix_plan``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from growthlens.llm.words import word_count
from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import Scratch, materialize
from growthlens.plans.ordering import with_position

_LEVELS_PER_SHUFFLE = 4
# NumPy's sampler needs fewer than 10**9 items. Half is reserved for the sources' partial blocks.
_MAX_FULL_BLOCKS = 5 * 10**8
_QUOTA_SCHEMA = (
    "first_shard long, end_shard long, source_key long, first_block long, blocks long"
)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's doc_id, source and ``size`` in words (0 for a null text).

    Rows with the same ``doc_id`` are assumed to be duplicates. Rows with a null id are dropped.
    """
    sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    return materialize(sizes.dropna(subset="doc_id").distinct())


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_position(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return sources.select(
        "source", weights[col("position") % len(weight_cycle)].alias("weight")
    )


def join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join a per-source table on ``source``, using null-safe equality."""
    sources = sources.withColumnRenamed("source", "same_source")
    return df.join(sources, col("source").eqNullSafe(col("same_source")), how).drop(
        "same_source"
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_passes: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``documents`` count and ``target`` in words.

    A budget of ``total_share`` times the total word count is allocated in proportion to ``weight``.
    Each target is capped at ``max_passes`` times its source's size, and the excess is redistributed
    among the other sources. A source without a positive weight gets a target of 0.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = materialize(join_on_source(totals, weights, "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_passes)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(cap, weight * words_per_weight).alias("target")
    return sources.select("source", "source_size", "documents", target)


def _shuffle_documents(
    sizes: DataFrame, targets: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Permute each source's documents once per pass and compute their starting word ``offset``.

    A pass of n documents is hashed into about sqrt(n) buckets (the ``lane`` column), so that the
    window partitions over a bucket and over a source's buckets stay small even for large sources.
    """
    passes = sequence(lit(0), F.ceil(col("target") / col("source_size")) - 1)
    bucketed = (
        join_on_source(sizes.filter(col("size") > 0), targets.filter(col("target") > 0))
        .withColumn("pass", explode(passes))
        .withColumn("draw", xxhash64(lit(seed), "pass", "doc_id"))
        .withColumn("lane", pmod("draw", F.ceil(sqrt("documents"))))
        .select("source_key", "pass", "lane", "draw", "doc_id", "size", "target")
    )
    bucket_keys = ["source_key", "pass", "lane"]
    source_cumsum = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("pass", "lane")
    )
    buckets = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("words"))
    buckets = buckets.select(
        *bucket_keys, (source_cumsum - col("words")).alias("lane_offset")
    )
    bucket_cumsum = F.sum("size").over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    )
    offset = (col("lane_offset") + bucket_cumsum - col("size")).alias("offset")
    return scratch.store(
        bucketed.join(buckets, bucket_keys).select(
            "source_key", "pass", "doc_id", "size", "target", offset
        )
    )


def _select_up_to_target(permuted: DataFrame, num_sources: int) -> DataFrame:
    """Select the documents within each source's target, plus the best fit for the remaining gap."""
    within_target = col("offset") + col("size") <= col("target")
    overflow = permuted.filter(~within_target)
    end_offsets = overflow.groupBy("source_key").agg(F.min("offset").alias("offset"))
    gap = col("target") - col("offset")
    abs_error = F.abs(gap - col("size"))
    best_fit = (
        overflow.drop("offset")
        .join(broadcast_if_small(end_offsets, num_sources), "source_key")
        .filter(abs_error < gap)
        .groupBy("source_key")
        .agg(
            min_by(struct(*permuted.columns), struct(abs_error, "doc_id")).alias("best")
        )
        .select("best.*")
    )
    return permuted.filter(within_target).union(best_fit)


@dataclass(frozen=True)
class _ShardAllocationTree:
    """A binary tree that allocates ``blocks`` to ``shards``, balanced to within one block."""

    blocks: int
    shards: int
    seed: int

    def divide(self, quotas: DataFrame) -> DataFrame:
        """Assign a ``shard`` to every source_key and ``block``, given each source's block count."""
        bounds = {"first_shard": 0, "end_shard": self.shards, "first_block": 0}
        nodes = quotas.withColumns(
            {name: lit(value).cast("long") for name, value in bounds.items()}
        )
        for _ in range(0, (self.shards - 1).bit_length(), _LEVELS_PER_SHUFFLE):
            nodes = nodes.groupBy("first_shard").applyInArrow(
                lambda node: self._descend(node), _QUOTA_SCHEMA
            )
        block_ids = sequence("first_block", col("first_block") + col("blocks") - 1)
        return nodes.select(
            "source_key",
            explode(block_ids).alias("block"),
            col("first_shard").alias("shard"),
        )

    def _descend(self, node: pa.Table) -> pa.Table:
        node = node.sort_by("source_key")
        quotas = (
            node[name].to_numpy() for name in ("source_key", "first_block", "blocks")
        )
        shard_range = node["first_shard"][0].as_py(), node["end_shard"][0].as_py()
        return pa.concat_tables(self._split(*shard_range, *quotas, _LEVELS_PER_SHUFFLE))

    def _split(
        self,
        first_shard: int,
        end_shard: int,
        keys: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        levels: int,
    ) -> Iterator[pa.Table]:
        keys = keys[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        if levels == 0 or end_shard - first_shard == 1:
            shard_range = {
                "first_shard": np.full(len(keys), first_shard),
                "end_shard": np.full(len(keys), end_shard),
            }
            yield pa.table(
                {
                    **shard_range,
                    "source_key": keys,
                    "first_block": starts,
                    "blocks": counts,
                }
            )
            return
        mid_shard = (first_shard + end_shard) // 2
        left_capacity = (
            self.blocks * mid_shard // self.shards
            - self.blocks * first_shard // self.shards
        )
        # Seed per tree node so that sampling is deterministic across task retries.
        rng = np.random.default_rng([self.seed, first_shard, end_shard])
        left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
        yield from self._split(
            first_shard, mid_shard, keys, starts, left_counts, levels - 1
        )
        yield from self._split(
            mid_shard,
            end_shard,
            keys,
            starts + left_counts,
            counts - left_counts,
            levels - 1,
        )


def plan_mix(
    sizes: DataFrame,
    targets: DataFrame,
    shard_words: int = 2**20,
    block_words: int = 2**12,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document occurrence in the mix: doc_id, size, pass, shard, position.

    ``sizes`` comes from ``compute_document_sizes`` and ``targets`` from ``compute_source_targets``.
    Documents are never split, so each source is within one document of its target. No document is
    repeated until its whole source has been sampled, and documents without words are excluded. The
    plan depends on ``seed``, but not on row order or partitioning. The block size is increased
    beyond ``block_words`` if there would be over 500 million blocks.
    """
    num_sources, total_words = targets.agg(count("*"), F.sum(F.ceil("target"))).first()
    block_words = max(block_words, ceil((total_words or 0) / _MAX_FULL_BLOCKS))
    keyed_targets = targets.withColumn(
        "source_key", xxhash64("source", isnull("source"))
    )
    with Scratch(sizes.sparkSession) as scratch:
        permuted = _shuffle_documents(
            sizes, broadcast_if_small(keyed_targets, num_sources), seed, scratch
        )
        block = expr(f"offset div {block_words}")
        sampled = materialize(
            _select_up_to_target(permuted, num_sources).withColumn("block", block)
        )

    quotas = sampled.groupBy("source_key").agg((F.max("block") + 1).alias("blocks"))
    num_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    num_shards = max(min(ceil(num_blocks * block_words / shard_words), num_blocks), 1)
    shard_assignments = _ShardAllocationTree(num_blocks, num_shards, seed).divide(
        quotas
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_id", "pass", lit(seed)), "doc_id", "pass"
    )
    position = (row_number().over(shuffle_window) - 1).cast("long").alias("position")
    return sampled.join(shard_assignments, ["source_key", "block"]).select(
        "doc_id", "size", "pass", "shard", position
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the full document row for each plan entry, partitioned by shard and in plan order."""
    unique_docs = docs.select("doc_id", struct("*").alias("row")).dropDuplicates(
        ["doc_id"]
    )
    return (
        unique_docs.join(plan, "doc_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("row.*")
    )
