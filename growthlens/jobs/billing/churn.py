"""Customer acquisition and churn. Customers are accounts; each input row is a subscription term."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthlens.jobs.report import format_report
from growthlens.operators import churn, intervals
from growthlens.sources.tables import read_table


def interval_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each subscription term to one row per month it overlaps, up to the latest start month.

    Intended as a base table for ad-hoc monthly analysis. Terms are never merged, and ``age`` is the
    number of months since each term's start.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions").select(
        "subscription_id", "account_id", "mrr", "start_date", "end_date"
    )
    return format_report(intervals.expand_intervals(subscriptions))


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous coverage intervals and the gaps between them in days.

    Overlapping and adjacent terms are merged, so each interval is one uninterrupted customer
    relationship. Ongoing intervals have a null end date.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return intervals.coverage_spells(subscriptions, entity="account_id")


def contract_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and churned contracts for each month in the exchange rate calendar.

    Contracts are identified by ``subscription_id``. A contract is still active in the month it
    ends, and can count as new again when it is repriced or resumed.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    calendar = read_table(spark, data_dir, "fx_rates")
    movement = churn.calendar_movement(
        subscriptions, calendar, day="rate_date", entity="subscription_id"
    )
    return format_report(
        movement.drop("net_change"),
        active="active_contracts",
        new="new_contracts",
        churned="churned_contracts",
    )


def customer_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 5, 1),
) -> DataFrame:
    """Count customers with an active, starting or ending term per month, with the net change.

    This measures contract activity, so a renewing customer counts as both churned and new. For
    actual customer loss, see ``contract_churn_rate``.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    movement = churn.interval_movement(subscriptions, first, last, entity="account_id")
    return format_report(
        movement,
        active="active_customers",
        new="new_customers",
        churned="churned_customers",
    )


def contract_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn, counting a customer as churned after a full month without coverage.

    Renewals don't count as churn. Churn is attributed to the inactive month, with the previous
    month's customers as the denominator.
    """
    return churn.interval_churn(
        read_table(spark, data_dir, "subscriptions"), entity="account_id"
    )


def boundary_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn as the share of customers active on the first day but not the last.

    The rate is available as soon as the month ends. Any term can cover either day, and mid-month
    gaps are ignored.
    """
    return churn.boundary_churn(
        read_table(spark, data_dir, "subscriptions"), entity="account_id"
    )


def consecutive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers retained for one, two and three consecutive months, by first-term cohort.

    A month without coverage ends the streak permanently, and returning customers don't join a new
    cohort.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return churn.consecutive_retention(subscriptions, periods=3, entity="account_id")


def subscription_survival(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2026, 6, 30)
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per plan, by term age in calendar months.

    Terms still active at the cutoff are right-censored. Averaging only the ended terms would
    underestimate their duration.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return churn.survival_curve(subscriptions, cutoff, by=["plan_name"])


def trial_conversion(
    spark: SparkSession, data_dir: str, *, days: int | None = None
) -> DataFrame:
    """Compute new customers' trial-to-paid conversion and time to convert, by first trial month.

    The conversion window is unlimited unless ``days`` is set.
    """
    subscriptions = read_table(spark, data_dir, "subscriptions")
    is_trial = col("plan_name") == "trial"
    is_paid = col("mrr") > 0
    return churn.trial_conversion(
        subscriptions, is_trial, is_paid, days, entity="account_id"
    )
