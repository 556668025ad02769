"""Approximate aggregations using mergeable, bounded-size sketches built on the map side.

The input is scanned once and only the sketches are shuffled, regardless of data skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lag,
    lead,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    zeroifnull,
)

from growthlens.functions.periods import truncate_to_period
from growthlens.operators.calendar import explode_periods
from growthlens.operators.quality import non_null
from growthlens.plans.windows import unpartitioned_window

# 2 ** 14 registers or samples per sketch give a standard error of about 0.8%.
PRECISION_BITS = 14


def daily_user_sketches(
    events: DataFrame, *, entity: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per ``day``, each up to about 16 kB."""
    return (
        non_null(events, entity, time)
        .groupBy(truncate_to_period(time, "day").alias("day"))
        .agg(hll_sketch_agg(entity, PRECISION_BITS).alias("sketch"))
    )


def _union_sketches(sketches: Sequence[Column]) -> Column:
    """Return the union of the non-null sketches, or null if all are null."""
    first_non_null = coalesce(*sketches)
    return reduce(hll_union, [coalesce(sketch, first_non_null) for sketch in sketches])


def estimate_trailing_users(
    sketches: DataFrame, windows: Sequence[int] = (1, 7, 28, 90)
) -> DataFrame:
    """Estimate ``users_<N>d`` for every ``event_date`` in the range of ``daily_user_sketches``.

    Sketch unions never double-count, so each window is built from overlapping sketches of the next
    shorter window: a 90-day window merges four 28-day sketches instead of 90 daily ones.
    """
    next_day = lead("day").over(unpartitioned_window().orderBy("day"))
    date_ranges = sketches.withColumn("through", coalesce(date_sub(next_day, 1), "day"))
    daily = explode_periods(
        date_ranges, col("day"), col("through"), "day", "event_date"
    )
    daily = daily.withColumn(
        "sketch_1", when(col("event_date") == col("day"), col("sketch"))
    )

    date_window = unpartitioned_window().orderBy("event_date")
    window_sizes = sorted({1, *windows})
    for shorter, longer in zip(window_sizes, window_sizes[1:]):
        offsets = [
            min(offset, longer - shorter) for offset in range(0, longer, shorter)
        ]
        lagged_sketches = {
            f"part_{n}": lag(f"sketch_{shorter}", n).over(date_window) for n in offsets
        }
        merged = _union_sketches([col(name) for name in lagged_sketches])
        daily = daily.withColumns(lagged_sketches).withColumn(
            f"sketch_{longer}", merged
        )
    return daily.select(
        "event_date",
        *[
            zeroifnull(hll_sketch_estimate(f"sketch_{n}")).alias(f"users_{n}d")
            for n in windows
        ],
    )


def monthly_user_sketches(
    events: DataFrame, *, entity: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Build one theta ``sketch`` of active users per ``month``, each up to 256 kB.

    Theta sketches are larger than HyperLogLog sketches, but support intersection.
    """
    return (
        non_null(events, entity, time)
        .groupBy(truncate_to_period(time, "month").alias("month"))
        .agg(theta_sketch_agg(entity, PRECISION_BITS).alias("sketch"))
    )


def retention_matrix(sketches: DataFrame) -> DataFrame:
    """Estimate how many of each month's users are active in each later month.

    Takes the output of ``monthly_user_sketches`` and returns ``month``, ``later_month``,
    ``active_users`` and ``retained_users``. The output size depends only on the number of months.
    """
    last_month = sketches.agg(F.max("month")).scalar()
    later_sketches = sketches.select(
        col("month").alias("later_month"), col("sketch").alias("later")
    )
    active_users = col("active_users")
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("sketch", "later")), active_users
    )
    retained_users = when(col("later_month") == col("month"), active_users).otherwise(
        intersection_size
    )
    with_estimates = sketches.withColumn(
        "active_users", theta_sketch_estimate("sketch")
    )
    return (
        explode_periods(
            with_estimates, col("month"), last_month, "month", "later_month"
        )
        .join(later_sketches, "later_month")
        .select(
            "month", "later_month", active_users, retained_users.alias("retained_users")
        )
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each group's exact non-null ``count`` and an estimate of each named quantile.

    Each estimate is an actual value from the group, with a rank error of at most ``rank_error``.
    """
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        non_null(df, value)
        .groupBy(*by)
        .agg(
            count("*").alias("count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
