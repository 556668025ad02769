"""Gaps and islands: group nearby intervals or consecutive days into runs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, unix_date, when

from growthlens.functions.clock import to_interval
from growthlens.functions.periods import truncate_to_period
from growthlens.operators.quality import non_null


def assign_run_ids(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    max_gap: int | timedelta,
    output_col: str = "run",
) -> DataFrame:
    """Assign each interval a run ID, numbered from 1 per key in time order.

    An interval starts a new run if it begins more than ``max_gap`` (days for dates) after all
    earlier intervals have ended. All intervals for a key are processed in one task, so callers
    should pre-aggregate them by day or time slot.
    """
    gap_threshold = to_interval(max_gap) if isinstance(max_gap, timedelta) else max_gap
    key_window = Window.partitionBy(*by).orderBy(start)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = when(col(start) <= max_previous_end + gap_threshold, 0).otherwise(1)
    return intervals.withColumn(output_col, is_new_run).withColumn(
        output_col, F.sum(output_col).over(key_window)
    )


def merge_runs(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    max_gap: int | timedelta,
    sum_cols: Sequence[str] = (),
    output_col: str = "run",
) -> DataFrame:
    """Return one row per ``assign_run_ids`` run, with its start, end and ``sum_cols`` totals."""
    return (
        assign_run_ids(intervals, by, start, end, max_gap, output_col)
        .groupBy(*by, output_col)
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(column).alias(column) for column in sum_cols],
        )
    )


def find_consecutive_day_runs(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    condition: Column | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive days on which a key has a row matching ``condition``.

    Returns the key, ``start_date``, ``end_date`` and ``days``. A day without a row breaks a run.
    """
    matching_rows = non_null(df if condition is None else df.filter(condition), time)
    day_rank = row_number().over(Window.partitionBy(*by).orderBy("_day"))
    return (
        matching_rows.select(*by, truncate_to_period(time, "day").alias("_day"))
        .distinct()
        .withColumn("_days_missed", unix_date("_day") - day_rank)
        .groupBy(*by, "_days_missed")
        .agg(
            F.min("_day").alias("start_date"),
            F.max("_day").alias("end_date"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_length)
        .drop("_days_missed")
    )
