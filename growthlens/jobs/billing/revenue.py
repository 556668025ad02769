"""Monthly recurring revenue (MRR): totals, breakdowns and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from growthlens.jobs.report import format_report
from growthlens.operators import revenue
from growthlens.sources.outputs import new_run_folder, write_table
from growthlens.sources.tables import read_table


def monthly_mrr(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Compute MRR, customer count and subscription count over the terms overlapping each month.

    MRR is not prorated: a term active for a single day contributes its full price. Terms with a
    null account count toward subscriptions and revenue, but not customers.
    """
    return format_report(
        revenue.monthly_mrr(read_table(spark, data_dir, "subscriptions"), first, last)
    )


def daily_mrr_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active MRR and distinct subscribed accounts per region for every calendar day.

    Dates range from the earliest start date to the latest. Unknown accounts are grouped under a
    null region.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return format_report(
        revenue.daily_mrr(
            subscriptions, read_table(spark, data_dir, "accounts"), "region"
        )
    )


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's MRR change into new, reactivated, expansion, contraction and churned MRR.

    Shows the growth drivers behind the total. Accounts are compared at each month end, and the
    movements reconcile opening MRR to closing MRR exactly.
    """
    return format_report(
        revenue.mrr_bridge(read_table(spark, data_dir, "subscriptions"))
    )


def nrr_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 6, 1),
) -> DataFrame:
    """Compute MRR retention by month for each start-month cohort in a date range.

    Each term has a fixed price and belongs to the cohort of its own start month, so the curve shows
    decay only. For retention including expansion, see ``trailing_year_nrr``.
    """
    curve = revenue.nrr_curve(read_table(spark, data_dir, "subscriptions"), first, last)
    return format_report(curve, cohort="cohort_month", age="months_since_signup")


def nrr_curve_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full revenue retention triangle, including empty cohorts.

    Empty cohorts have no initial MRR or retention rate, but keep the cohort months contiguous.
    """
    curve = revenue.nrr_curve(
        read_table(spark, data_dir, "subscriptions"), include_empty=True
    )
    return format_report(curve, cohort="cohort_month", age="months_since_signup")


def trailing_year_nrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 12-month net and gross revenue retention per segment.

    Net retention includes expansion, so a value above 1 means revenue from existing customers is
    growing. Gross retention caps each account at its MRR from a year earlier.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    accounts = read_table(spark, data_dir, "accounts")
    return format_report(
        revenue.trailing_nrr(subscriptions, accounts, "segment", months=12)
    )


def mrr_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open-ended MRR by region and start month, with the month-over-month change.

    Shows how much each month's sales still contribute, not the total MRR active in that month.
    Months with no open-ended MRR are skipped in the comparison.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return format_report(
        revenue.mrr_change(
            read_table(spark, data_dir, "accounts"), subscriptions, "region"
        )
    )


def _load_account_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return revenue.open_mrr(
        read_table(spark, data_dir, "accounts"), subscriptions, "region"
    )


def active_mrr_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the MRR of terms with no end date per region; regions with no such terms get null."""
    return format_report(
        revenue.active_mrr(_load_account_mrr(spark, data_dir), "region")
    )


def top_accounts_by_mrr(spark: SparkSession, data_dir: str, *, n: int = 2) -> DataFrame:
    """Return the top ``n`` accounts by open-ended MRR in each region."""
    return format_report(
        revenue.top_accounts(_load_account_mrr(spark, data_dir), "region", n).drop(
            "place"
        )
    )


def regional_mrr_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report each region's open-ended MRR and its top two accounts.

    Writes ``account_mrr`` and the derived tables ``region_mrr`` and ``top_accounts``. Regions with
    no subscriptions are included with nulls.
    """
    output_dir = out_dir or new_run_folder(spark, "regional_mrr_report")
    account_mrr = write_table(
        _load_account_mrr(spark, data_dir), f"{output_dir}/account_mrr"
    )
    region_mrr = write_table(
        revenue.active_mrr(account_mrr, "region"), f"{output_dir}/region_mrr"
    )
    top_accounts = write_table(
        revenue.top_accounts(account_mrr, "region", 2), f"{output_dir}/top_accounts"
    )
    pivot_exprs = [
        F.max(when(col("place") == rank, col(column))).alias(f"{ordinal}_{suffix}")
        for rank, ordinal in enumerate(("first", "second"), start=1)
        for column, suffix in (
            ("account_id", "account_id"),
            ("acct_mrr", "account_mrr"),
        )
    ]
    return format_report(
        region_mrr.unionByName(top_accounts, allowMissingColumns=True)
        .groupBy("region")
        .agg(F.max("total_active_mrr").alias("total_active_mrr"), *pivot_exprs)
    )


def seat_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's paid seats with its monthly active users to find unused subscriptions.

    Seats are counted at month end. Utilization above 1 indicates an upsell opportunity.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return format_report(
        revenue.seat_utilization(
            subscriptions, read_table(spark, data_dir, "user_events")
        )
    )


def unpaid_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's monthly usage by subscription status to find unpaid usage.

    The status is paid, free, lapsed or unsubscribed as of the event date. Anonymous events are
    attributed to the account they occurred in.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return format_report(
        revenue.usage_by_cover(
            subscriptions, read_table(spark, data_dir, "user_events")
        )
    )
