"""Supplier order and delivery metrics for plants. Duplicate rows count as separate orders."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, percentile

from growthlens.functions.numbers import safe_divide, total
from growthlens.functions.periods import truncate_to_period
from growthlens.jobs.report import format_report
from growthlens.operators.quality import non_null
from growthlens.operators.ranking import nth_highest, top_n
from growthlens.operators.timeseries import running_totals
from growthlens.sources.tables import read_table

_PLANT_MONTH_KEYS = ("plant", "month")


def ytd_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly units delivered per plant, with YTD totals and month-over-month growth.

    The year-to-date total resets in January. Growth is a fraction relative to the plant's previous
    month with deliveries, even across year boundaries.
    """
    orders = read_table(spark, data_dir, "supplier_orders")
    monthly_totals = running_totals(
        orders, ["plant"], "delivery_date", "units_delivered", "month", "year"
    )
    return format_report(
        monthly_totals,
        period="month",
        total="monthly",
        running_total="ytd_running",
        growth="mom",
    )


def _load_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        non_null(
            read_table(spark, data_dir, "supplier_orders"), "supplier_id", "order_date"
        )
        .groupBy(
            "plant",
            truncate_to_period("order_date", "month").alias("month"),
            "supplier_id",
        )
        .agg(F.sum("spend").alias("spend"))
    )


def top_n_exact(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return at most n top suppliers by spend per plant and month, breaking ties by lowest ID."""
    supplier_spend = _load_supplier_spend(spark, data_dir)
    return format_report(
        top_n(
            supplier_spend, _PLANT_MONTH_KEYS, "spend", n, tie_breakers=["supplier_id"]
        )
    )


def top_n_with_ties(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 3,
    ties: Literal["dense", "rank"] = "dense"
) -> DataFrame:
    """Return the top n suppliers by spend per plant and month, including ties.

    Tied suppliers share a rank, so a group can have more than n rows. Uses dense ranking by
    default. With ``ties="rank"``, ties leave gaps in the ranking.
    """
    return format_report(
        top_n(
            _load_supplier_spend(spark, data_dir), _PLANT_MONTH_KEYS, "spend", n, ties
        )
    )


def nth_highest_per_group(
    spark: SparkSession, data_dir: str, *, n: int = 2
) -> DataFrame:
    """Return the suppliers with the n-th highest total spend per plant and month.

    Uses dense ranking, so the second highest of the totals 9, 9 and 7 is 7.
    """
    return format_report(
        nth_highest(
            _load_supplier_spend(spark, data_dir), _PLANT_MONTH_KEYS, "spend", n
        )
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts, spend, delivery refusal rate and lead times for each supplier.

    Lead time percentiles are exact, computed from a frequency count of each distinct lead time in
    days.
    """
    is_delivered = col("delivery_date").isNotNull()
    refused_count = count_if(is_delivered & (col("units_delivered") == 0))
    lead_time_percentiles = percentile(
        datediff("delivery_date", "order_date"), [0.5, 0.9]
    )
    return format_report(
        non_null(read_table(spark, data_dir, "supplier_orders"), "supplier_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("orders"),
            count_if(~is_delivered).alias("open_orders"),
            total("spend").alias("spend"),
            safe_divide(refused_count, count_if(is_delivered)).alias("refusal_rate"),
            lead_time_percentiles[0].alias("median_lead_days"),
            lead_time_percentiles[1].alias("p90_lead_days"),
        )
    )
