"""Per-key time series operators: latest values, changes, running totals and rolling means."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    unix_date,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from growthlens.functions.numbers import safe_divide, safe_divide_rounded, total
from growthlens.functions.periods import Grain, truncate_to_period
from growthlens.operators.quality import non_null
from growthlens.operators.ranking import top_n


def with_previous_values(
    series: DataFrame, by: Sequence[str], time: str, **columns: str
) -> DataFrame:
    """Add lagged columns, specified as ``new_name="column"``. They are null in a key's first row.

    ``series`` must have at most one row per key and period.
    """
    key_window = Window.partitionBy(*by).orderBy(time)
    return series.withColumns(
        {name: lag(source).over(key_window) for name, source in columns.items()}
    )


def period_change(value: str, by: Sequence[str], time: str) -> Column:
    """Return the difference from the previous row. Expects one row per key and period."""
    return col(value) - lag(value).over(Window.partitionBy(*by).orderBy(time))


def running_total(
    value: str, by: Sequence[str], time: str, reset: Grain = "year"
) -> Column:
    """Return the cumulative sum within each ``reset`` period. Expects one row per key and period."""
    reset_window = Window.partitionBy(*by, truncate_to_period(time, reset)).orderBy(
        time
    )
    return F.sum(value).over(
        reset_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def trailing_mean(value: str, by: Sequence[str], time: str, periods: int) -> Column:
    """Return the unrounded mean of up to the last ``periods`` rows. Expects a gap-free series."""
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy(time)
        .rowsBetween(1 - periods, Window.currentRow)
    )
    return safe_divide(
        F.sum(value).over(trailing_window), count(value).over(trailing_window)
    )


def latest(
    df: DataFrame, by: Sequence[str], time: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each key, breaking ties by the lowest ``tie_breakers`` values."""
    return top_n(non_null(df, time), by, time, 1, tie_breakers=tie_breakers).drop(
        "place"
    )


def latest_with_previous(
    df: DataFrame, by: Sequence[str], time: str, value: str
) -> DataFrame:
    """Return each key's ``latest_time``, ``latest_value`` and ``previous_value``.

    Identical readings are deduplicated. On a timestamp tie, the lowest value counts as the latest.
    """
    readings = non_null(df, time).select(*by, time, value).distinct()
    return (
        top_n(readings, by, time, 2, tie_breakers=[value])
        .groupBy(*by)
        .agg(
            F.max(time).alias("latest_time"),
            F.max(when(col("place") == 1, col(value))).alias("latest_value"),
            F.max(when(col("place") == 2, col(value))).alias("previous_value"),
        )
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    value: str,
    grain: Grain = "month",
    reset: Grain = "year",
) -> DataFrame:
    """Compute ``total``, ``running_total`` and ``growth`` per key and non-empty ``period``.

    The running total restarts in every ``reset`` period. Growth is the fractional change from the
    key's previous total, even across missing periods and resets.
    """
    period_totals = (
        non_null(df, time)
        .groupBy(*by, truncate_to_period(time, grain).alias("period"))
        .agg(total(value).alias("total"))
    )
    return with_previous_values(period_totals, by, "period", previous="total").select(
        *period_totals.columns,
        running_total("total", by, "period", reset).alias("running_total"),
        safe_divide(col("total") - col("previous"), "previous").alias("growth"),
    )


def rolling_mean(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    value: str,
    window: int = 7,
    frame: Literal["days", "rows"] = "days",
    scale: int = 2,
) -> DataFrame:
    """Compute the ``rolling_mean`` per key and non-empty ``day``, rounded from the exact quotient.

    The mean covers all readings in the last ``window`` calendar days or, with ``frame="rows"``,
    the last ``window`` days that have data. Missing days are never treated as 0.
    """
    key_window = Window.partitionBy(*by).orderBy("day_number")
    frame_builders = {"days": key_window.rangeBetween, "rows": key_window.rowsBetween}
    if frame not in frame_builders:
        raise ValueError(f"frame must be 'days' or 'rows', not {frame!r}")
    trailing_window = frame_builders[frame](1 - window, Window.currentRow)
    if isinstance(df.schema[value].dataType, DoubleType | FloatType):
        mean = F.round(safe_divide("sum", "readings"), scale)
    else:
        mean = safe_divide_rounded("sum", "readings", scale)
    return (
        non_null(df, time)
        .groupBy(*by, truncate_to_period(time, "day").alias("day"))
        .agg(F.sum(value).alias("sum"), count(value).alias("readings"))
        .withColumn("day_number", unix_date("day"))
        .withColumns(
            {name: F.sum(name).over(trailing_window) for name in ("sum", "readings")}
        )
        .select(*by, "day", mean.alias("rolling_mean"))
    )


def stock_cover(
    readings: DataFrame, by: Sequence[str], time: str, quantity: str
) -> DataFrame:
    """Compute consumed and restocked units, demand and days of cover per key from stock readings.

    Daily stock is the day's lowest reading, carried forward to the next day with a reading.
    ``daily_demand`` is consumption per in-stock day. It is used to estimate ``days_of_cover`` for
    the ``latest_stock`` and ``lost_units`` during stockouts. Null and negative quantities are
    ignored.
    """
    key_window = Window.partitionBy(*by).orderBy("day")
    stock = col("stock")
    stock_changes = (
        non_null(readings, time)
        .filter(col(quantity) >= 0)
        .groupBy(*by, truncate_to_period(time, "day").alias("day"))
        .agg(F.min(quantity).alias("stock"))
        .withColumns(
            {
                "change": lead(stock).over(key_window) - stock,
                "days": datediff(lead("day").over(key_window), "day"),
            }
        )
    )
    totals = stock_changes.groupBy(*by).agg(
        total(greatest(-col("change"), lit(0))).alias("consumed_units"),
        total(greatest(col("change"), lit(0))).alias("restocked_units"),
        total(when(stock > 0, col("days"))).alias("days_in_stock"),
        total(when(stock == 0, col("days"))).alias("days_out_of_stock"),
        max_by(stock, "day").alias("latest_stock"),
    )
    daily_demand = safe_divide("consumed_units", "days_in_stock")
    return totals.withColumns(
        {
            "daily_demand": daily_demand,
            "days_of_cover": safe_divide("latest_stock", daily_demand),
            "lost_units": daily_demand * col("days_out_of_stock"),
        }
    )
