"""Conversion metrics for the purchase funnel: product view, add to cart, purchase."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from growthlens.functions.numbers import safe_divide_rounded
from growthlens.jobs.product.events import PURCHASE_FUNNEL
from growthlens.jobs.report import format_report
from growthlens.operators import funnels
from growthlens.sources.tables import read_table

_RATE_PLACES = 4


def _rename_step_columns(df: DataFrame, suffix: str) -> DataFrame:
    return format_report(
        df,
        reached_1=f"viewed_{suffix}",
        reached_2=f"added_{suffix}",
        reached_3=f"purchased_{suffix}",
    )


def _compute_funnel_conversion(
    spark: SparkSession, data_dir: str, *modes: str, strict: bool = False
) -> DataFrame:
    events = read_table(spark, data_dir, "user_events")
    funnel = replace(PURCHASE_FUNNEL, strict=strict)
    counts = _rename_step_columns(funnels.funnel_counts(events, funnel, modes), "users")
    return counts.withColumns(
        {
            "view_to_cart_rate": safe_divide_rounded(
                "added_users", "viewed_users", _RATE_PLACES
            ),
            "cart_to_purchase_rate": safe_divide_rounded(
                "purchased_users", "added_users", _RATE_PLACES
            ),
            "view_to_purchase_rate": safe_divide_rounded(
                "purchased_users", "viewed_users", _RATE_PLACES
            ),
        }
    )


def funnel_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each purchase funnel step independently of the other steps.

    A later step may have more users than an earlier one, so conversion rates can exceed 1.
    """
    return _compute_funnel_conversion(spark, data_dir, "unordered").drop("mode")


def funnel_sequential(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count users who reached each purchase funnel step in order.

    Steps with equal timestamps count as in order unless ``strict`` is set.
    """
    return _compute_funnel_conversion(
        spark, data_dir, "sequential", strict=strict
    ).drop("mode")


def purchase_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unordered and sequential purchase funnels across all users.

    Returns one row per ``mode``. In sequential mode, a step counts if it occurs at or after the
    previous step, with no conversion window. The difference between the rows reflects users who
    skip or reorder steps.
    """
    return _compute_funnel_conversion(spark, data_dir, "unordered", "sequential")


def funnel_conversion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sequential purchase funnel per country, with exact median times between steps.

    Highlights the slowest steps. Unknown users and users without a country are grouped under a
    null country.
    """
    events = read_table(spark, data_dir, "user_events")
    users = read_table(spark, data_dir, "app_users")
    funnel_by_country = funnels.conversion_times(
        events, users, PURCHASE_FUNNEL, by="country"
    )
    return format_report(
        _rename_step_columns(funnel_by_country, "users"),
        median_minutes_2="median_minutes_to_cart",
        median_minutes_3="median_minutes_to_purchase",
    )


def session_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly purchase funnel for steps completed in order within a single session.

    This is stricter than the user-level funnel, so it surfaces checkout failures sooner. Each
    session is attributed to the week in which it starts.
    """
    events = read_table(spark, data_dir, "user_events")
    weekly_counts = _rename_step_columns(
        funnels.session_funnel(events, PURCHASE_FUNNEL, "week"), "sessions"
    )
    conversion_rate = safe_divide_rounded(
        "purchased_sessions", "viewed_sessions", _RATE_PLACES
    )
    return weekly_counts.withColumn("view_to_purchase_rate", conversion_rate)
