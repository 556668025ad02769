"""Cohort analysis of shop customers by first purchase month.

Guest purchases and purchases without a date are excluded. Duplicate rows count as separate
purchases, and null revenue is treated as 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format

from growthlens.functions.numbers import safe_divide_rounded
from growthlens.jobs.report import format_report
from growthlens.operators import cohorts, retention
from growthlens.sources.tables import read_table

_COHORT_COLUMNS = {"entity": "customer_id", "time": "order_date"}


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months with cohort and age, as input for cohort analysis.

    Age is measured in calendar months, so 31 January to 1 February counts as one month.
    """
    return cohorts.assign_cohorts(
        read_table(spark, data_dir, "purchases"), **_COHORT_COLUMNS
    )


def cohort_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a triangular grid pairing each purchase cohort with every month from its start.

    Join it to a sparse cohort report to fill in missing rows. The grid ends at the month of the
    latest purchase.
    """
    return cohorts.cohort_grid(
        read_table(spark, data_dir, "purchases"), **_COHORT_COLUMNS
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each purchase cohort that purchased again in each later month.

    Shows whether newer cohorts retain better than older ones. Months in which a cohort made no
    purchases have no row.
    """
    return retention.cohort_retention(
        read_table(spark, data_dir, "purchases"), **_COHORT_COLUMNS
    ).select(
        date_format("cohort", "yyyy-MM").alias("cohort_month"),
        col("age").alias("months_since_signup"),
        col("retained").alias("retained_customers"),
        "cohort_size",
        safe_divide_rounded("retained", "cohort_size", 4).alias("retention_rate"),
    )


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase cohort's monthly revenue relative to its first month.

    The ratio can exceed 1 when retained customers spend more, and refunds can make it negative.
    """
    purchases = read_table(spark, data_dir, "purchases")
    return format_report(
        cohorts.revenue_retention(purchases, amount="revenue", **_COHORT_COLUMNS),
        cohort="cohort_month",
        age="months_since_signup",
        revenue="monthly_revenue",
        initial_revenue="month0_revenue",
    )


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per acquired customer, by purchase cohort and month.

    Compare it with customer acquisition cost to find a cohort's payback period. Months without
    purchases carry forward the previous value.
    """
    curve = cohorts.ltv_curve(
        read_table(spark, data_dir, "purchases"), amount="revenue", **_COHORT_COLUMNS
    )
    return format_report(curve, cohort="cohort_month", age="months_since_signup")


def retention_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law decay to each purchase cohort's retention and extrapolate to month 24.

    Makes recent cohorts comparable with mature ones. ``doubling_factor`` is the multiplier applied
    to retention each time cohort age doubles. A cohort needs purchases in at least three months
    after its first to be fitted.
    """
    observed_retention = retention.cohort_retention(
        read_table(spark, data_dir, "purchases"), **_COHORT_COLUMNS
    )
    return retention.fit_power_law(observed_retention).select(
        col("cohort").alias("cohort_month"),
        "points",
        col("scale").alias("month1_rate"),
        F.pow(2, "exponent").alias("doubling_factor"),
        (col("scale") * F.pow(24, "exponent")).alias("month24_rate"),
    )


def repeat_purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat customer counts and days to the second distinct purchase date, per cohort."""
    timing = retention.time_to_return(
        read_table(spark, data_dir, "purchases"), **_COHORT_COLUMNS
    )
    return format_report(timing, cohort="cohort_month", returned="repeat_customers")
