"""Hierarchy operators over adjacency lists, which may contain missing parents or cycles.

Traversal uses pointer jumping: each iteration joins every node to its current ancestor, doubling
the distance covered. A depth of D thus takes about log2(D) iterations, with at most one row per
node in each and no depth limit. Each iteration is materialized, which truncates the lineage and
detects the skewed ancestor keys that the next join has to salt. Intermediate tables that the
result doesn't read are deleted.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from growthlens.functions.numbers import total, integer_divide
from growthlens.operators.quality import non_null
from growthlens.plans.lineage import Scratch, materialize, materialize_observing
from growthlens.plans.skew import hot_keys, salted_join


def _find_hot_parents(nodes: DataFrame, parent: str) -> list:
    """Return the parent ids that are hot keys in the first iteration."""
    return nodes.agg(hot_keys(parent)).first()[0]


def _traverse_ancestors(
    links: DataFrame,
    skewed_keys: list,
    scratch: Scratch,
    separator: str | None = None,
    max_level: float = math.inf,
) -> tuple[DataFrame, DataFrame | None]:
    """Follow the ``above`` pointer from every ``node`` to the nearest node with a ``goal``.

    Returns the resolved rows, with that ``goal`` and a ``level`` that is 1 at the goal's own node;
    and the unresolved rows, or None. Unless ``max_level`` stopped the traversal early, unresolved
    rows are in or below a cycle. Rows whose ancestor chain is broken are dropped. With a
    ``separator``, the ``path`` values along the chain are concatenated, topmost first. Only the
    resolved rows remain readable after ``scratch`` is closed.
    """
    is_resolved = col("goal").isNotNull()
    jump_columns = {
        "above": col("ahead.above"),
        "goal": col("ahead.goal"),
        "level": col("ahead.level") + col("level"),
    }
    if separator is not None:
        jump_columns["path"] = concat("ahead.path", lit(separator), "path")

    state = links.withColumn("level", lit(1).cast("long"))
    resolved = state.filter(is_resolved)
    unresolved = state.filter(~is_resolved)
    stride = 1
    while True:
        ancestors = state.select(
            col("node").alias("above"), struct(*jump_columns).alias("ahead")
        )
        stride *= 2
        newly_resolved, unresolved, metrics = scratch.split_off(
            salted_join(unresolved, ancestors, "above", skewed_keys, "node")
            .withColumns(jump_columns)
            .drop("ahead"),
            is_resolved,
            climbing=count_if(~is_resolved),
            just_in_reach=count_if(is_resolved & (col("level") == stride)),
            hot=hot_keys(when(~is_resolved, col("above"))),
        )
        resolved = resolved.unionByName(newly_resolved)
        skewed_keys = metrics["hot"]
        if not metrics["climbing"]:
            return resolved, None
        # Levels are contiguous: if no node resolved at this level, none can resolve deeper.
        if not metrics["just_in_reach"] or stride >= max_level:
            return resolved, unresolved
        state = resolved.unionByName(unresolved)


def _double_subtree_depth(
    state: DataFrame, stride: int, skewed_keys: list
) -> DataFrame:
    """Run one iteration of ``_aggregate_subtrees``, doubling the ``stride`` levels aggregated.

    Each node sends the aggregates of its top ``stride`` levels to ``above``, its ancestor that
    many steps up, and advances its pointer to that ancestor's own ``above``. It also tracks the
    ``lowest`` id on the part of its ancestor chain covered so far, and the distance ``to_lowest``.
    """
    with_ancestor = non_null(state, "above")
    contributions = with_ancestor.select(
        col("above").alias("node"),
        "size",
        "amount",
        (col("height") + stride).alias("height"),
    )
    ancestors = state.select(
        col("node").alias("above"),
        struct("above", "lowest", "to_lowest").alias("ahead"),
    )
    has_lower_id = col("ahead.lowest") < col("lowest")
    distance = when(has_lower_id, col("ahead.to_lowest") + stride).otherwise(
        col("to_lowest")
    )
    next_pointers = salted_join(
        with_ancestor, ancestors, "above", skewed_keys, "node"
    ).select(
        "node",
        "ahead.above",
        least("lowest", "ahead.lowest").alias("lowest"),
        distance.alias("to_lowest"),
    )
    merged = (
        state.drop("above", "lowest", "to_lowest")
        .unionByName(contributions, allowMissingColumns=True)
        .unionByName(next_pointers, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[F.sum(name).alias(name) for name in ("size", "amount")],
            *[
                F.max(name).alias(name)
                for name in ("parent", "own", "height", "above", "lowest", "to_lowest")
            ],
        )
    )
    # Drop parents that have no row: they received contributions too, but their own amount is null.
    return non_null(merged, "own")


def _aggregate_subtrees(
    nodes: DataFrame,
    skewed_keys: list,
    materialize_fn: Callable = materialize_observing,
) -> tuple[DataFrame, DataFrame | None]:
    """Aggregate the subtree of each ``node``, given its ``parent`` and non-null ``own`` amount.

    Returns the nodes outside cycles, with the ``size``, ``amount`` and ``height`` of their subtree;
    and the cycle members, or None. Cycle members are the nodes whose height never converges. They
    include the ``lowest`` id in their cycle and the distance ``to_lowest``. Both results read the
    tables that ``materialize_fn`` writes.
    """
    zero = lit(0).cast("long")
    state = nodes.select("node", "parent", "own").withColumns(
        {
            "size": zero + 1,
            "amount": col("own"),
            "height": zero,
            "above": col("parent"),
            "lowest": col("node"),
            "to_lowest": zero,
        }
    )
    converged = state.limit(0)
    stride = 1
    while True:
        next_state = _double_subtree_depth(state, stride, skewed_keys)
        stride *= 2
        is_growing = col("height") == stride - 1
        # Heights and distances are contiguous, so these counts detect a taller tree or longer cycle.
        state, metrics = materialize_fn(
            next_state,
            growing=count_if(is_growing),
            tall_tree=count_if(col("height") == stride - 2),
            long_loop=count_if(is_growing & (col("to_lowest") == stride - 1)),
            hot=hot_keys("above"),
        )
        if not metrics["tall_tree"] and not metrics["long_loop"]:
            cycle_nodes = state.filter(is_growing).select(
                "node", "own", "lowest", "to_lowest"
            )
            acyclic_nodes = converged.unionByName(state.filter(~is_growing))
            return acyclic_nodes, cycle_nodes if metrics["growing"] else None
        skewed_keys = metrics["hot"]
        is_active = is_growing | col("above").isNotNull()
        converged = converged.unionByName(state.filter(~is_active))
        state = state.filter(is_active)


def descendants(
    nodes: DataFrame,
    root: int | str,
    max_depth: int | None = None,
    *,
    key: str,
    parent: str,
    name: str,
    separator: str = " > ",
) -> DataFrame:
    """Return all descendants of ``root``, with their ``level`` and a ``hierarchy_path`` of names.

    Direct reports have level 1. The root needs no row and is excluded from both the result and the
    paths, so a cycle through it terminates there. A path is null if any name in it is null.
    ``max_depth`` limits the number of levels returned.
    """
    links = nodes.filter(col(key) != root).select(
        col(key).alias("node"),
        col(parent).alias("parent"),
        col(name).alias("name"),
        col(parent).alias("above"),
        when(col(parent) == root, True).alias("goal"),
        col(name).alias("path"),
    )
    max_level = math.inf if max_depth is None else max_depth
    with Scratch(nodes.sparkSession) as scratch:
        resolved, _ = _traverse_ancestors(
            links, _find_hot_parents(nodes, parent), scratch, separator, max_level
        )
    if max_depth is not None:
        resolved = resolved.filter(col("level") <= max_depth)
    result = resolved.select("node", "parent", "name", "level", "path")
    return result.toDF(key, parent, name, "level", "hierarchy_path")


def trace_roots(nodes: DataFrame, *, key: str, parent: str) -> DataFrame:
    """Resolve each node's topmost ancestor, returning ``status``, ``top_id`` and ``depth``.

    The status is ``rooted`` if the ancestor chain ends at a node without a parent, or ``orphaned``
    if it ends at one whose parent has no row. Otherwise it is ``in_loop`` or ``under_loop``;
    ``top_id`` is then the lowest id in the cycle, and ``depth`` is the distance to the nearest
    cycle member.
    """
    edges = nodes.select(col(key).alias("node"), col(parent).alias("parent"))
    parents = nodes.select(col(key).alias("parent"), lit(True).alias("has_row"))
    root_status = when(col("parent").isNull(), "rooted").otherwise("orphaned")
    root_info = struct(root_status.alias("status"), col("node").alias("top_id"))
    skewed_keys = _find_hot_parents(nodes, parent)
    links = salted_join(edges, parents, "parent", skewed_keys, "node", "left").select(
        "node",
        "parent",
        col("parent").alias("above"),
        when(col("has_row").isNull(), root_info).alias("goal"),
    )
    depth = (col("level") - 1).alias("depth")
    with Scratch(nodes.sparkSession) as scratch:
        resolved, unresolved = _traverse_ancestors(
            materialize(links), skewed_keys, scratch
        )
        result = resolved.select("node", "goal.*", depth)

        if unresolved is not None:
            # Find the cycle members, then traverse from each unresolved node to the nearest one.
            zero_weighted = unresolved.withColumn("own", lit(0))
            _, cycle_nodes = _aggregate_subtrees(
                zero_weighted, skewed_keys, scratch.store_observing
            )
            cycle_links = unresolved.select("node", col("parent").alias("above")).join(
                cycle_nodes.select("node", col("lowest").alias("goal")), "node", "left"
            )
            cycle_resolved, _ = _traverse_ancestors(
                materialize(cycle_links), skewed_keys, scratch
            )
            status = when(col("level") == 1, "in_loop").otherwise("under_loop")
            result = result.unionByName(
                cycle_resolved.select(
                    "node", status.alias("status"), col("goal").alias("top_id"), depth
                )
            )
    return result.withColumnRenamed("node", key)


def _aggregate_cycles(cycle_nodes: DataFrame, arc_length: int) -> DataFrame:
    """Extend each cycle member's aggregates from its own branches to the whole cycle.

    Members further from the cycle's lowest id reach a node directly. Paths from those nearer to it
    wrap around, which adds the cycle length to their distance.
    """
    bucketed = cycle_nodes.withColumns(
        {
            "arc": integer_divide(col("to_lowest"), arc_length),
            "deepest": col("to_lowest") + col("levels_below"),
        }
    )
    cycle_window = Window.partitionBy("lowest")
    max_depth = F.max("deepest")
    preceding_frame = (Window.unboundedPreceding, -1)
    arc_stats = (
        bucketed.groupBy("lowest", "arc")
        .agg(
            count("*").alias("length"),
            F.sum(col("total_reports") + 1).alias("size"),
            F.sum(col("reports_amount") + col("own")).alias("amount"),
            max_depth.alias("deepest"),
        )
        .select(
            "lowest",
            "arc",
            *[
                F.sum(name).over(cycle_window).alias(name)
                for name in ("length", "size", "amount")
            ],
            max_depth.over(
                cycle_window.orderBy("arc").rowsBetween(*preceding_frame)
            ).alias("nearer"),
            max_depth.over(
                cycle_window.orderBy(desc("arc")).rowsBetween(*preceding_frame)
            ).alias("further"),
        )
    )
    arc_window = Window.partitionBy("lowest", "arc")
    nearer_depth = greatest(
        max_depth.over(arc_window.orderBy("to_lowest").rowsBetween(*preceding_frame)),
        "nearer",
    )
    further_depth = greatest(
        max_depth.over(arc_window.orderBy(desc("to_lowest"))), "further"
    )
    return bucketed.join(arc_stats, ["lowest", "arc"]).select(
        "node",
        (col("direct_reports") + (col("length") > 1).cast("int")).alias(
            "direct_reports"
        ),
        (col("size") - 1).alias("total_reports"),
        (col("amount") - col("own")).alias("reports_amount"),
        (
            greatest(further_depth, nearer_depth + col("length")) - col("to_lowest")
        ).alias("levels_below"),
    )


def roll_up_hierarchy(
    nodes: DataFrame, *, key: str, parent: str, amount: str, arc_length: int = 100_000
) -> DataFrame:
    """Aggregate the descendants of each node.

    Returns ``direct_reports``, ``total_reports``, ``reports_amount`` and ``levels_below``. A node
    never counts as its own report; in a cycle, every other member does. The transitive closure is
    never built, so the work doesn't multiply with the depth. Cycles are partitioned into arcs of
    ``arc_length`` members, so even a very large one is distributed across tasks.
    """
    weighted = nodes.select(key, parent, zeroifnull(amount)).toDF(
        "node", "parent", "own"
    )
    acyclic_nodes, cycle_nodes = _aggregate_subtrees(
        weighted, _find_hot_parents(nodes, parent)
    )
    aggregations = {
        "direct_reports": count("*"),
        "total_reports": F.sum("size"),
        "reports_amount": total("amount"),
        "levels_below": F.max("height") + 1,
    }
    branch_stats = acyclic_nodes.groupBy(col("parent").alias("node")).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )

    def join_branch_stats(df: DataFrame) -> DataFrame:
        return df.join(branch_stats, "node", "left").fillna(0, [*aggregations])

    result = join_branch_stats(acyclic_nodes.select("node"))
    if cycle_nodes is not None:
        result = result.unionByName(
            _aggregate_cycles(materialize(join_branch_stats(cycle_nodes)), arc_length)
        )
    return result.withColumnRenamed("node", key)
