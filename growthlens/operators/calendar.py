"""Calendar spines and time series gap filling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from growthlens.functions.numbers import total
from growthlens.functions.periods import (
    Bound,
    Grain,
    add_periods,
    truncate_bound,
    truncate_to_period,
    periods_between,
)


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select()


def explode_periods(
    df: DataFrame, first: Column, last: Column, grain: Grain, output_col: str = "period"
) -> DataFrame:
    """Explode each row into one row per period from ``first`` through ``last``.

    Rows whose ``first`` period is after their ``last`` are dropped.
    """
    span = col("_span")
    return (
        df.withColumns({"_first": first, "_last": last})
        .withColumn("_span", periods_between("_first", "_last", grain))
        .withColumn("_step", explode(when(span >= 0, sequence(lit(0), span))))
        .select(
            *df.columns, add_periods("_first", col("_step"), grain).alias(output_col)
        )
    )


def build_calendar_spine(
    spark: SparkSession, first: date | Column, last: date | Column, grain: Grain
) -> DataFrame:
    """Generate every ``period`` from the one containing ``first`` through that of ``last``."""
    start_period = truncate_bound(first, grain)
    end_period = truncate_bound(last, grain)
    return explode_periods(_single_row_df(spark), start_period, end_period, grain)


def build_spine_from_data(
    df: DataFrame, time: str, grains: Sequence[Grain]
) -> DataFrame:
    """Generate one row per ``grain`` and ``period``, covering the time range of the input."""
    time_range = df.agg(F.min(time).alias("earliest"), F.max(time).alias("latest"))
    first_day = truncate_to_period("earliest", "day")
    day_spine = explode_periods(
        time_range, first_day, truncate_to_period("latest", "day"), "day", "day"
    )
    period_structs = [
        struct(
            lit(grain).alias("grain"), truncate_to_period("day", grain).alias("period")
        )
        for grain in grains
    ]
    return (
        day_spine.select("earliest", "day", inline(array(*period_structs)))
        .filter(col("day") == greatest("period", first_day))
        .select("grain", "period")
    )


def fill_series_gaps(
    df: DataFrame,
    grain: Grain,
    *,
    time: str = "period",
    by: Sequence[str] = (),
    totals: Sequence[str] = (),
    balances: Sequence[str] = (),
    first: Bound = None,
    last: Bound = None,
) -> DataFrame:
    """Aggregate to one row per key and ``period``, filling in missing periods.

    Columns in ``totals`` are summed per period and are 0 for empty periods. Columns in ``balances``
    hold deltas and are returned as running totals as of the end of each period, including deltas
    before ``first``. Every key gets every period from ``first`` through ``last``; an omitted bound
    defaults to the key's own earliest or latest period.

    Each aggregated row is exploded up to the next one, which avoids joining keys to a calendar
    spine. The window processes at most one row per key and period.
    """
    value_cols = [*totals, *balances]
    bounds = {
        "_opening": truncate_bound(first, grain),
        "_closing": truncate_bound(last, grain),
    }
    input_df = df.filter(col(time).isNotNull())
    if not by and first is not None:
        # Add an all-null placeholder row so an ungrouped series spans its range on empty input.
        input_df = input_df.unionByName(
            _single_row_df(df.sparkSession), allowMissingColumns=True
        )

    # Clamp out-of-range rows to the period immediately before or after the range.
    source_period = col("_at")
    start_period = col("_opening")
    end_period = col("_closing")
    lower_bound = add_periods(start_period, -1, grain)
    upper_bound = add_periods(end_period, 1, grain)
    period_sums = (
        input_df.withColumns(bounds)
        .withColumn(
            "_at",
            least(greatest(truncate_to_period(time, grain), lower_bound), upper_bound),
        )
        .groupBy(*by, *bounds, "_at")
        .agg(*[total(name).alias(name) for name in value_cols])
    )

    series_window = Window.partitionBy(*by).orderBy("_at")
    is_earliest = lag("_at").over(series_window).isNull()
    period_before_next = add_periods(lead("_at").over(series_window), -1, grain)
    intervals = period_sums.withColumns(
        {
            "_from": coalesce(
                when(is_earliest, start_period), greatest(source_period, start_period)
            ),
            "_to": coalesce(period_before_next, end_period, source_period),
            **{name: F.sum(name).over(series_window) for name in balances},
        }
    )
    period = col("period")
    return explode_periods(intervals, col("_from"), col("_to"), grain).select(
        *by,
        period,
        *[
            when(period == source_period, col(name)).otherwise(0).alias(name)
            for name in totals
        ],
        *[
            when(period >= source_period, col(name)).otherwise(0).alias(name)
            for name in balances
        ],
    )
