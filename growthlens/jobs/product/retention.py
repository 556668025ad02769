"""User retention metrics. Any event with a non-null user ID and timestamp counts as activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthlens.functions.numbers import safe_divide
from growthlens.jobs.report import format_report
from growthlens.operators import retention, sketches
from growthlens.sources.outputs import new_run_folder, write_table
from growthlens.sources.tables import read_table


def cohort_retention_dense(
    spark: SparkSession,
    data_dir: str,
    *,
    first_cohort: date = date(2025, 1, 1),
    last_cohort: date = date(2025, 3, 1),
    horizon: date = date(2025, 6, 1),
) -> DataFrame:
    """Compute monthly retention for a range of first-seen cohorts, zero-filled up to ``horizon``.

    Intended for heatmaps, which need a dense matrix. Cohorts are assigned over the full history
    before filtering, so users first seen before the range are excluded.
    """
    events = read_table(spark, data_dir, "user_events")
    retention_matrix = retention.cohort_retention(
        events, cohorts=(first_cohort, last_cohort), dense=True, horizon=horizon
    )
    return format_report(
        retention_matrix,
        cohort="cohort_month",
        age="month_number",
        retained="retained_users",
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in weeks 1 to 3 for each weekly first-seen cohort.

    Gives an early signal of a product change's impact. Weeks are evaluated independently, so a
    user can be inactive in week 1 and retained in week 2.
    """
    return retention.retention_wide(
        read_table(spark, data_dir, "user_events"), "week", periods=3
    )


def period_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month retention of active users, regardless of signup date.

    Both retained and churned users are attributed to the earlier month. The last month in the
    event log has no following month, so all of its users appear as churned.
    """
    return retention.period_retention(
        read_table(spark, data_dir, "user_events"), "month"
    )


def activity_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's active users with no events in the following month."""
    return period_retention(spark, data_dir).drop("retained_users", "retention_rate")


def _compute_first_week_retention(
    spark: SparkSession, data_dir: str, windows: dict[str, tuple[int, int]]
) -> DataFrame:
    users = read_table(spark, data_dir, "app_users")
    return retention.window_retention(
        users, read_table(spark, data_dir, "user_events"), windows
    )


def day7_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention within seven days per signup date, excluding and including day 0.

    Windows use calendar days, and users without events remain in the cohort. The difference
    between the two rates reflects users who were active only on their signup day.
    """
    windows = {"retained_users": (1, 7), "retained_users_from_day0": (0, 7)}
    return _compute_first_week_retention(spark, data_dir, windows).select(
        "signup_date",
        "cohort_size",
        "retained_users",
        safe_divide("retained_users", "cohort_size").alias("retention_rate"),
        "retained_users_from_day0",
        safe_divide("retained_users_from_day0", "cohort_size").alias(
            "retention_rate_from_day0"
        ),
    )


def day7_retention_from_day0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of users with any activity from day 0 through day 7, per signup date."""
    cohorts = _compute_first_week_retention(spark, data_dir, {"retained_users": (0, 7)})
    return cohorts.withColumn(
        "retention_rate", safe_divide("retained_users", "cohort_size")
    )


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly active users into new, returning and resurrected for growth accounting.

    Returning users were active in the previous month. Resurrected users were last active before
    that. The three categories sum to total active users.
    """
    return retention.user_lifecycle(read_table(spark, data_dir, "user_events"), "month")


def resurrected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who returned after at least one full inactive month, omitting months with none."""
    monthly_counts = user_lifecycle(spark, data_dir).select(
        "month", "resurrected_users"
    )
    return monthly_counts.filter(col("resurrected_users") > 0)


def approx_retention_matrix(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the active user overlap for each pair of months without shuffling user IDs.

    Writes ``monthly_user_sketches`` and derives all estimates from that table.
    """
    output_path = out_dir or new_run_folder(spark, "approx_retention_matrix")
    monthly_sketches = sketches.monthly_user_sketches(
        read_table(spark, data_dir, "user_events")
    )
    return sketches.retention_matrix(
        write_table(monthly_sketches, f"{output_path}/monthly_user_sketches")
    )
