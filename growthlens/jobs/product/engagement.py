"""Active user metrics. Any event with a non-null user ID and timestamp counts as activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens.functions.numbers import safe_divide
from growthlens.operators import engagement, sketches
from growthlens.operators.calendar import build_spine_from_data
from growthlens.sources.outputs import new_run_folder, write_table
from growthlens.sources.tables import read_table


def calendar_spine_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine spanning the event log, for reports that must include empty periods.

    Anonymous events count toward the date range. The ``grain`` column distinguishes daily rows
    from monthly rows.
    """
    return build_spine_from_data(
        read_table(spark, data_dir, "user_events"), "event_time", ["day", "month"]
    )


def dau_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users (DAU) with a seven-day rolling average to smooth out weekends.

    Days without events are zero-filled and lower the average, so outages remain visible.
    """
    return engagement.daily_active_users(
        read_table(spark, data_dir, "user_events"), window=7
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct users over trailing 1, 7 and 28-day windows, with DAU/MAU stickiness.

    Daily counts are not additive because a user can be active on multiple days. If an error of
    about 1% is acceptable, ``approx_active_users`` is much cheaper.
    """
    counts = engagement.rolling_active_users(
        read_table(spark, data_dir, "user_events"), (1, 7, 28)
    )
    return counts.withColumn("stickiness", safe_divide("users_1d", "users_28d"))


def dau_wau_stickiness(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Compute monthly stickiness as average DAU divided by average weekly active users (WAU).

    Each week is attributed entirely to the month containing its Monday. Days and weeks without
    activity are excluded from the averages.
    """
    return engagement.stickiness(
        read_table(spark, data_dir, "user_events"), first, last
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's streaks of consecutive active days and longest inactivity gap.

    Returns one row per user, to distinguish daily users from occasional ones. An isolated active
    day is a streak of length 1.
    """
    return engagement.activity_streaks(read_table(spark, data_dir, "user_events"))


def active_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly histogram of users by number of active days, to identify power users."""
    return engagement.frequency_histogram(read_table(spark, data_dir, "user_events"))


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adoption among active users, and first-time adopters, per month and event type."""
    return engagement.feature_adoption(
        read_table(spark, data_dir, "user_events"), "event_type"
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate active users over trailing 1, 7, 28 and 90-day windows without shuffling user IDs.

    Writes ``daily_user_sketches`` and derives all estimates from that table.
    """
    output_path = out_dir or new_run_folder(spark, "approx_active_users")
    daily_sketches = sketches.daily_user_sketches(
        read_table(spark, data_dir, "user_events")
    )
    stored_sketches = write_table(daily_sketches, f"{output_path}/daily_user_sketches")
    return sketches.estimate_trailing_users(stored_sketches, (1, 7, 28, 90))
