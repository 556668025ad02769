"""Data quality filters and metrics."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    lit,
    pmod,
    shiftright,
    when,
)

from growthlens.functions.numbers import safe_divide, total
from growthlens.plans.windows import unpartitioned_window


def non_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return rows.filter(reduce(and_, [col(name).isNotNull() for name in columns]))


def _count_duplicate_rows(rows: DataFrame, row_id: str | None) -> DataFrame:
    """Return one row with ``repeated_row``: the duplicate count, excluding first occurrences."""
    if row_id is None:
        grouped = rows.groupBy(*rows.columns)
        distinct_count = lit(1)
    else:
        # Pack each block of 64 consecutive ids into one bitmap to reduce the shuffle size.
        bit_index = pmod(row_id, lit(64)).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
        grouped = rows.groupBy(shiftright(row_id, 6))
        distinct_count = bit_count(bit_or(bit_mask))
    duplicate_counts = grouped.agg((count("*") - distinct_count).alias("repeated_row"))
    return duplicate_counts.agg(total("repeated_row").alias("repeated_row"))


def _count_rule_violations(
    rows: DataFrame, parents: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row with ``total_rows``, ``unknown_reference`` and a failure count per check.

    The tables are unioned and aggregated together, so a task holds each key once. Aggregating them
    separately and joining would hold it four times: in a hash table and in a sort on either side.
    """
    failure_flags = [condition.alias(name) for name, condition in checks.items()]
    is_parent = col("_is_parent")
    is_unknown = col(key).isNotNull() & ~col("_known")
    return (
        rows.select(key, lit(False).alias("_is_parent"), *failure_flags)
        .unionByName(
            parents.select(key, lit(True).alias("_is_parent")), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(
            bool_or(is_parent).alias("_known"),
            count_if(~is_parent).alias("total_rows"),
            *[count_if(name).alias(name) for name in checks],
        )
        .withColumn("unknown_reference", when(is_unknown, col("total_rows")))
        .agg(
            *[
                total(name).alias(name)
                for name in ["total_rows", "unknown_reference", *checks]
            ]
        )
    )


def audit_source(
    rows: DataFrame,
    parents: DataFrame,
    *,
    key: str,
    time: str,
    row_id: str | None = None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run data quality checks, returning ``rule``, ``total_rows`` and ``failed_rows`` per rule.

    ``repeated_row`` counts duplicates after the first occurrence, ``missing_value`` rows with a
    null ``key`` or ``time``, and ``unknown_reference`` rows whose ``key`` is absent from
    ``parents``. ``rules`` adds conditions that mark a row as failed. If rows are duplicates exactly
    when they share a non-null integer ``row_id``, passing it avoids most of the shuffle.
    """
    checks = {"missing_value": col(key).isNull() | col(time).isNull(), **(rules or {})}
    rule_names = ["repeated_row", "unknown_reference", *checks]
    # Aggregate each branch before the union. Otherwise AQE splits one stage's tasks between them by
    # shuffle bytes, and the many narrow key rows end up in very few tasks.
    return (
        _count_rule_violations(rows, parents, key, checks)
        .unionByName(_count_duplicate_rows(rows, row_id), allowMissingColumns=True)
        .agg(*[total(name).alias(name) for name in ["total_rows", *rule_names]])
        .unpivot("total_rows", rule_names, "rule", "failed_rows")
        .select("rule", "total_rows", "failed_rows")
    )


def arrival_delay_distribution(
    events: DataFrame, *, time: str, arrival: str
) -> DataFrame:
    """Count ``deliveries`` by the number of calendar days between event time and arrival time.

    ``share_arrived`` is the cumulative share delayed by at most ``days_late``, which shows how
    complete a day's data is after that many days.
    """
    delivery_count = F.sum("deliveries")
    cumulative_count = delivery_count.over(unpartitioned_window().orderBy("days_late"))
    return (
        non_null(events, time, arrival)
        .groupBy(datediff(arrival, time).cast("long").alias("days_late"))
        .agg(count("*").alias("deliveries"))
        .withColumn(
            "share_arrived",
            safe_divide(cumulative_count, delivery_count.over(unpartitioned_window())),
        )
    )
