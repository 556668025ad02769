"""Distributed, recursive similarity join within regions of shingle sets.

A region that fits in one task is joined locally. A larger one is split recursively into Voronoi
partitions around sampled pivots, with boundary sets replicated using triangle-inequality windows
(Silva and Reed, "Exploiting MapReduce-based Similarity Joins", 2012). Windows cannot separate a
dense cluster of near-duplicates, so such a region is hash-partitioned into tiles instead
(Das Sarma et al., "ClusterJoin", 2014).

Planning uses only ids. Shingles are joined in only for the tasks that compare them.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from growthlens.llm import jaccard_space as space
from growthlens.plans.broadcast import broadcast_if_small
from growthlens.plans.lineage import Scratch

# For task sizing, a set has weight 1, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 2**13

_LINK_SCHEMA = "left_id long, right_id long, similarity double"
_ASSIGNMENT_SCHEMA = "region long, set_id long, size int, parts array<int>, anchor long, similarity double"


def _set_weight() -> Column:
    return 1 + floor(col("size") / _SHINGLES_PER_WEIGHT_UNIT)


def _find_region_links(rows: pa.Table, percent: int, spanning: bool) -> pa.Table:
    link_batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for ids, distances, adjacency in space.iter_region_links(
        space.Region.of(rows, percent)
    ):
        if spanning:
            parents, _ = space.build_spanning_forest(adjacency)
            right = np.flatnonzero(parents != np.arange(len(ids)))
            left = parents[right]
        else:
            left, right = np.nonzero(np.triu(adjacency, 1))
        link_batches.append((ids[left], ids[right], 1 - distances[left, right]))
    arrays = [np.concatenate(column) for column in zip(*link_batches)]
    return pa.table(arrays, names=["left_id", "right_id", "similarity"])


def _assign_slice_partitions(rows: pa.Table, percent: int) -> pa.Table:
    """Assign a slice's sets to Voronoi partitions using the sample shared by the region's slices.

    A set linked to the sample's largest connected component also gets an ``anchor``: a sampled set
    that connects it to all other anchored sets.
    """
    sample = space.Region.of(rows.filter(pc.field("sampled")), percent)
    members = space.Region.of(rows.filter(~pc.field("sampled")), percent)
    sample_distances, sample_adjacency = sample.compare(sample)
    distances, adjacency = members.compare(sample)
    pivots = space.select_pivots(sample_distances, sample.window)
    partition_mask = space.assign_voronoi_partitions(
        distances[:, pivots], sample.window
    )

    parents, roots = space.build_spanning_forest(sample_adjacency)
    adjacency &= roots == np.bincount(roots).argmax()
    anchors = adjacency.argmax(axis=1)
    # Anchor sampled sets to their spanning-tree parents to keep the sample's component connected.
    member_indices, sample_indices = np.nonzero(members.ids[:, None] == sample.ids)
    anchors[member_indices] = parents[sample_indices]
    return pa.table(
        {
            "region": rows["region"][: len(members)],
            "set_id": members.ids,
            "size": pa.array(map(len, members.sets), pa.int32()),
            "parts": pa.array(
                [np.flatnonzero(row) for row in partition_mask], pa.list_(pa.int32())
            ),
            "anchor": pa.array(sample.ids[anchors], mask=~adjacency.any(axis=1)),
            "similarity": 1 - distances[np.arange(len(members)), anchors],
        }
    )


@dataclass(frozen=True)
class RegionJoin:
    """Exact similarity join of the materialized ``sets`` (set_id, shingles) within given regions.

    Each task compares about ``task_sets`` sets at once, or fewer if they are very large. With
    ``spanning``, the join finds only enough links to produce the same connected components, and
    skips comparisons between sets that are already connected through a region's sample.
    """

    sets: DataFrame
    percent: int
    task_sets: int
    spanning: bool
    scratch: Scratch

    def links(self, members: DataFrame) -> DataFrame:
        """Return the links among ``members`` (region, set_id, size). May contain duplicates."""
        leaf_dfs, anchor_link_dfs, total_count = [], [], 0
        members, count = self.scratch.store_counting(members)
        while True:
            total_count += count
            oversized, oversized_count = self.scratch.store_counting(
                self._too_large(members)
            )
            if not oversized_count:
                leaf_dfs.append(members)
                break
            oversized = broadcast_if_small(oversized, oversized_count)
            leaf_dfs.append(members.join(oversized, "region", "left_anti"))
            placed = self.scratch.store(self._place(members.join(oversized, "region")))
            split_plan = broadcast_if_small(
                self.scratch.store(self._outcomes(placed)), oversized_count
            )
            placed = placed.join(split_plan, "region")

            dense = placed.filter(~col("splits"))
            tiles, tile_count = self.scratch.store_counting(_build_tiles(dense))
            leaf_dfs.append(tiles)
            total_count += tile_count
            anchored = dense.filter(col("anchor") != col("set_id"))
            anchor_link_dfs.append(anchored.select("anchor", "set_id", "similarity"))
            members, count = self.scratch.store_counting(
                _parts(placed.filter("splits"))
            )
            if not count:
                break

        percent, spanning = self.percent, self.spanning
        leaves = self._with_shingles(
            reduce(DataFrame.union, leaf_dfs), total_count
        ).groupBy("region")
        leaf_links = leaves.applyInArrow(
            lambda rows: _find_region_links(rows, percent, spanning), _LINK_SCHEMA
        )
        return reduce(DataFrame.union, anchor_link_dfs, leaf_links)

    def _with_shingles(self, members: DataFrame, count: int) -> DataFrame:
        members = broadcast_if_small(members.drop("size"), count)
        return self.sets.select("set_id", "shingles").join(members, "set_id")

    def _too_large(self, members: DataFrame) -> DataFrame:
        """Return the regions too large for one task, with the number of ``slices`` each needs."""
        num_slices = ceil(F.sum(_set_weight()) / self.task_sets).alias("slices")
        regions = members.groupBy("region").agg(num_slices, F.count("*").alias("sets"))
        return regions.filter("slices > 1 AND sets > 2").drop("sets")

    def _place(self, members: DataFrame) -> DataFrame:
        """Partition each oversized region by comparing its slices with a sample of the region."""
        member_hash = xxhash64("region", "set_id")
        samples = (
            members.groupBy(
                "region", "slices", pmod(member_hash, lit(space.NUM_PIVOTS))
            )
            .agg(min_by("set_id", member_hash).alias("set_id"))
            .select("region", "set_id", explode(sequence(lit(0), col("slices") - 1)))
        )
        sliced = members.select(
            "region", "set_id", pmod(member_hash, col("slices")).alias("slice")
        )
        rows = sliced.withColumn("sampled", lit(False)).union(
            samples.withColumn("sampled", lit(True))
        )
        percent = self.percent
        slices = self._with_shingles(*self.scratch.store_counting(rows)).groupBy(
            "region", "slice"
        )
        placed = slices.applyInArrow(
            lambda rows: _assign_slice_partitions(rows, percent), _ASSIGNMENT_SCHEMA
        )
        return (
            placed
            if self.spanning
            else placed.withColumn("anchor", lit(None).cast("long"))
        )

    def _outcomes(self, placed: DataFrame) -> DataFrame:
        """Return whether each region's pivots split it, and the strip counts for tiling if not."""
        partitions = placed.select("region", explode("parts").alias("part")).groupBy(
            "region", "part"
        )
        pair_counts = (
            partitions.count()
            .groupBy("region")
            .agg(F.sum(col("count") ** 2).alias("pairs"))
        )

        def count_strips(condition: Column) -> Column:
            total_weight = F.sum(when(condition, _set_weight()))
            return least(ceil(2 * total_weight / self.task_sets), count_if(condition))

        regions = placed.groupBy("region").agg(
            F.count("*").alias("sets"),
            count_strips(col("anchor").isNull()).alias("loose_strips"),
            count_strips(col("anchor").isNotNull()).alias("anchored_strips"),
        )
        is_splittable = col("pairs") <= space.MAX_PAIR_FRACTION * col("sets") ** 2
        return regions.join(pair_counts, "region").select(
            "region", is_splittable.alias("splits"), "loose_strips", "anchored_strips"
        )


def _parts(placed: DataFrame) -> DataFrame:
    replicated = placed.select("*", explode("parts").alias("part"))
    return replicated.select(
        xxhash64("region", "part").alias("region"), "set_id", "size"
    )


def _build_tiles(placed: DataFrame) -> DataFrame:
    """Build one tile per pair of a region's strips (hash buckets), unless both are anchored."""
    is_unanchored = col("anchor").isNull()
    num_unanchored_strips = col("loose_strips")
    set_hash = xxhash64("set_id")
    strip = when(is_unanchored, pmod(set_hash, num_unanchored_strips)).otherwise(
        num_unanchored_strips + pmod(set_hash, col("anchored_strips"))
    )
    num_partners = num_unanchored_strips + when(
        is_unanchored, col("anchored_strips")
    ).otherwise(0)
    replicated = placed.filter(num_unanchored_strips > 0).select(
        "*",
        strip.alias("strip"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    tile_id = xxhash64(
        "region", least("strip", "partner"), greatest("strip", "partner")
    )
    return replicated.select(tile_id.alias("region"), "set_id", "size")
