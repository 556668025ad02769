"""Exact top-N, median and value tier operators."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    row_number,
)

from growthlens.functions.numbers import safe_divide, total, integer_divide
from growthlens.operators.quality import non_null
from growthlens.plans.ordering import with_position
from growthlens.plans.windows import unpartitioned_window

Ties = Literal["break", "rank", "dense"]

_RANKING_FUNCTIONS = {"break": row_number, "rank": F.rank, "dense": dense_rank}


def top_n(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    n: int,
    ties: Ties = "break",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return each group's rows in the top ``n`` ranks by descending ``measure``, with ``place``.

    Values 9, 9 and 7 are ranked 1, 2, 3 with ``ties="break"``, where the lowest ``tie_breakers``
    come first; 1, 1, 3 with ``"rank"``; and 1, 1, 2 with ``"dense"``. Nulls sort last. For ``n``
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in every task
    before the shuffle, so only the top rows of a large group are shuffled.
    """
    if ties not in _RANKING_FUNCTIONS:
        raise ValueError(
            f"ties must be one of {', '.join(_RANKING_FUNCTIONS)}, not {ties!r}"
        )
    order_by = [desc_nulls_last(measure)]
    if ties == "break":
        order_by += [asc_nulls_last(name) for name in tie_breakers]
    rank = _RANKING_FUNCTIONS[ties]().over(Window.partitionBy(*by).orderBy(*order_by))
    top_ranked = df.withColumn("place", rank).filter(col("place") <= n)
    return top_ranked.withColumn("place", col("place").cast("long"))


def nth_highest(df: DataFrame, by: Sequence[str], measure: str, n: int) -> DataFrame:
    """Return all rows with the ``n``-th highest distinct non-null ``measure`` in their group."""
    top_ranked = top_n(non_null(df, measure), by, measure, n, ties="dense")
    return top_ranked.filter(col("place") == n).drop("place")


def median_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's median row, or both middle rows for an even size, with ``group_size``."""
    median_offset = F.abs(2 * col("position") + 1 - col("group_size"))
    return with_position(df, order_by, by).filter(median_offset <= 1).drop("position")


def value_tiers(
    purchases: DataFrame, tiers: int = 10, *, entity: str, amount: str
) -> DataFrame:
    """Bucket customers into equal-sized tiers by descending value and aggregate each ``tier``.

    Returns the tier's ``customers``, ``purchases``, ``revenue``, its lowest customer value as
    ``min_value``, and the ``cumulative_share`` of total revenue from it and all higher tiers.
    """
    customer_totals = (
        non_null(purchases, entity)
        .groupBy(entity)
        .agg(count("*").alias("purchases"), total(amount).alias("value"))
    )
    tier = integer_divide(col("position") * tiers, col("group_size")) + 1
    revenue = F.sum("revenue")
    share = safe_divide(
        revenue.over(unpartitioned_window().orderBy("tier")),
        revenue.over(unpartitioned_window()),
    )
    return (
        with_position(customer_totals, [desc("value"), entity])
        .groupBy(tier.alias("tier"))
        .agg(
            count("*").alias("customers"),
            F.sum("purchases").alias("purchases"),
            F.sum("value").alias("revenue"),
            F.min("value").alias("min_value"),
        )
        .withColumn("cumulative_share", share)
    )
