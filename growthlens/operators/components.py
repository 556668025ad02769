"""Connected components for graphs of any size and topology.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) until every component is a star centred on its minimum node. The number of edges
never grows, and even long chains converge in few iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from growthlens.functions.numbers import total
from growthlens.operators.quality import non_null
from growthlens.plans.lineage import Scratch, materialize, materialize_observing
from growthlens.plans.skew import hot_keys, salted_join


def _run_star_contraction(edges: DataFrame, hot_nodes: Sequence) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    large_star_edges = salted_join(
        edges, min_neighbours, "low", hot_nodes, "high", "left"
    ).select("high", coalesce("lowest", "low").alias("low"))
    min_neighbours = large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        large_star_edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return node_degrees.filter("is_high = 1 AND n > 1").count() == 0


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the minimum node reachable from it.

    Minimum nodes and isolated nodes are omitted, so after a left join a null component should be
    coalesced to the node itself. Edges are undirected; duplicate edges, self-loops and edges with
    a null endpoint are ignored.
    """
    next_edges = edges.filter(col(left) != col(right)).select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    next_edges = next_edges.distinct()
    with Scratch(edges.sparkSession) as scratch:
        while True:
            current_edges, metrics = scratch.store_observing(
                next_edges, hubs=hot_keys("low")
            )
            scratch.keep_only(current_edges)
            if _is_star_forest(current_edges):
                return materialize(current_edges.toDF("node", "component"))
            next_edges = _run_star_contraction(current_edges, metrics["hubs"])


def group_by_shared_items(df: DataFrame, entity: str, item: str) -> DataFrame:
    """Group entities that are transitively connected through shared items.

    Returns one row per entity with ``group_id`` (the group's minimum entity), ``group_size``,
    ``group_items`` (the group's distinct item count) and ``joint_items`` (the number of items the
    entity shares with another entity). Each item links its entities only to its minimum entity,
    which avoids generating all pairs for popular items.
    """
    with Scratch(df.sparkSession) as scratch:
        entity_items, metrics = scratch.store_observing(
            non_null(df, entity, item)
            .select(entity, item)
            .toDF("node", "item")
            .distinct(),
            hot=hot_keys("item"),
        )
        item_owners = entity_items.groupBy("item").agg(
            F.min("node").alias("owner"), (count("*") > 1).alias("is_joint")
        )
        edges = scratch.store(
            salted_join(entity_items, item_owners, "item", metrics["hot"], "node")
            .groupBy("node", "owner")
            .agg(count("*").alias("items"), count_if("is_joint").alias("joint_items"))
        )
        owned_item_count = total(when(col("node") == col("owner"), col("items")))
        members, metrics = materialize_observing(
            edges.groupBy("node")
            .agg(
                owned_item_count.alias("owned"),
                F.sum("joint_items").alias("joint_items"),
            )
            .join(connected_components(edges, "node", "owner"), "node", "left")
            .withColumn("group_id", coalesce("component", "node")),
            hot=hot_keys("group_id"),
        )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("owned").alias("group_items")
    )
    return salted_join(members, group_stats, "group_id", metrics["hot"], "node").select(
        col("node").alias(entity),
        "group_id",
        "group_size",
        "group_items",
        "joint_items",
    )
