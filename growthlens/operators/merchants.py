"""Merchant performance metrics based on the ``status`` recorded at settlement.

``payments`` may contain redelivered duplicates, and ``merchants`` has one row per ``merchant_id``.
Amounts are summed without conversion, unless an operator requires a ``base_amount``.

For tables with other column names, pass ``columns``, such as ``{"transaction_id": "id"}``.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofyear,
    desc,
    lag,
    last_day,
    least,
    lit,
    row_number,
    when,
)

from growthlens.functions.numbers import safe_divide, safe_divide_rounded, total
from growthlens.functions.periods import Bound, truncate_to_period, in_period_range
from growthlens.operators.authorization import (
    AUTHORIZED,
    CHARGEBACK,
    REFUNDED,
    unique_payments,
)
from growthlens.operators.calendar import fill_series_gaps
from growthlens.operators.cohorts import assign_cohorts, aggregate_cohorts
from growthlens.operators.naming import takes_column_names
from growthlens.operators.quality import non_null
from growthlens.operators.ranking import top_n
from growthlens.operators.runs import merge_runs
from growthlens.operators.timeseries import period_change

_VOLUME_COLUMNS = {"amount": "authorized_amount", "count": "authorized_transactions"}


@takes_column_names
def settled_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments that have a merchant and flag authorizations, chargebacks and refunds."""
    statuses = {
        "is_authorized": AUTHORIZED,
        "is_chargeback": CHARGEBACK,
        "is_refund": REFUNDED,
    }
    flags = {name: col("status") == status for name, status in statuses.items()}
    return unique_payments(non_null(payments, "merchant_id").withColumns(flags))


@takes_column_names
def status_totals(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return name, country, status counts and ``authorized_amount`` per merchant with payments."""
    counts = (
        settled_payments(payments)
        .groupBy("merchant_id")
        .agg(
            count("*").alias("total_transaction_count"),
            count_if("is_authorized").alias("authorized_transactions"),
            total(when(col("is_authorized"), col("amount"))).alias("authorized_amount"),
            count_if("is_chargeback").alias("chargebacks"),
            count_if("is_refund").alias("refunds"),
        )
    )
    merchant_details = merchants.select("merchant_id", "merchant_name", "country")
    return merchant_details.join(counts, "merchant_id", "right")


def authorized_totals(totals: DataFrame) -> DataFrame:
    """Select the authorized count and amount from ``status_totals``, largest amount first."""
    return totals.select(
        "merchant_id", "merchant_name", "authorized_transactions", "authorized_amount"
    ).orderBy(desc("authorized_amount"), "merchant_id")


def _status_rate_columns(min_count: int) -> list[Column]:
    """Build the percentage columns for ``status_totals``; null below ``min_count`` payments."""
    ratios = {
        "authorization_rate": ("authorized_transactions", "total_transaction_count"),
        "chargeback_rate": ("chargebacks", "authorized_transactions"),
        "refund_rate": ("refunds", "authorized_transactions"),
    }
    meets_min_count = col("total_transaction_count") >= min_count
    return [
        when(
            meets_min_count, safe_divide_rounded(col(numerator) * 100, denominator, 2)
        ).alias(name)
        for name, (numerator, denominator) in ratios.items()
    ]


def status_rates(totals: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute percentages for merchants in ``status_totals`` with at least ``min_count`` payments.

    The authorization rate is relative to all payments. Chargeback and refund rates are relative to
    authorized payments, since only those can be reversed.
    """
    eligible = totals.filter(col("total_transaction_count") >= min_count)
    return eligible.select(
        "merchant_id", "total_transaction_count", *_status_rate_columns(min_count)
    )


def top_merchants(
    totals: DataFrame,
    by: str = "country",
    n: int = 1,
    measure: Literal["amount", "count"] = "amount",
) -> DataFrame:
    """Return the top ``n`` merchants in each group of ``status_totals`` by authorized volume.

    Ties are broken by ascending ``merchant_id``.
    """
    if measure not in _VOLUME_COLUMNS:
        raise ValueError(f"measure must be 'amount' or 'count', not {measure!r}")
    volumes = totals.select(
        "merchant_id", by, col(_VOLUME_COLUMNS[measure]).alias("authorized_volume")
    )
    top_ranked = top_n(
        volumes, [by], "authorized_volume", n, tie_breakers=["merchant_id"]
    )
    return top_ranked.withColumnRenamed("place", "rnk")


def merchant_health(
    totals: DataFrame, top_ranked: DataFrame, min_count: int = 3
) -> DataFrame:
    """Add rates to every merchant in ``status_totals`` and flag those in ``top_ranked``."""
    flags = top_ranked.select("merchant_id", lit(True).alias("is_country_top"))
    return (
        totals.select("*", *_status_rate_columns(min_count))
        .drop("chargebacks", "refunds")
        .join(flags, "merchant_id", "left")
        .fillna(False, "is_country_top")
    )


@takes_column_names
def chargeback_spells(
    payments: DataFrame, percent: int = 1, min_months: int = 2
) -> DataFrame:
    """Find runs of consecutive months in which a merchant's chargeback rate exceeds ``percent``.

    Returns the ``first_month``, ``last_month`` and number of ``months``, and over the whole run the
    ``authorized_transactions``, ``chargebacks`` and ``chargeback_rate``, which is chargebacks as a
    percentage of authorizations.
    """
    count_columns = ["authorized_transactions", "chargebacks"]
    excessive_months = (
        settled_payments(non_null(payments, "created_at"))
        .groupBy(
            "merchant_id",
            truncate_to_period("created_at", "month").alias("first_month"),
        )
        .agg(
            count_if("is_authorized").alias("authorized_transactions"),
            count_if("is_chargeback").alias("chargebacks"),
        )
        .filter(col("chargebacks") * 100 > col("authorized_transactions") * percent)
        .withColumns({"last_day": last_day("first_month"), "months": lit(1)})
    )
    runs = merge_runs(
        excessive_months,
        ["merchant_id"],
        "first_month",
        "last_day",
        1,
        ["months", *count_columns],
    )
    return runs.filter(col("months") >= min_months).select(
        "merchant_id",
        "first_month",
        truncate_to_period("last_day", "month").alias("last_month"),
        "months",
        *count_columns,
        safe_divide_rounded(col("chargebacks") * 100, count_columns[0], 2).alias(
            "chargeback_rate"
        ),
    )


def _aggregate_daily_amounts(
    payments: DataFrame, first: Bound, last: Bound
) -> DataFrame:
    """Return gap-filled daily ``authorized_amount`` per merchant, with running total ``so_far``.

    Payments outside the range only contribute their merchant id, so they need no deduplication.
    """
    is_in_range = in_period_range("created_at", first, last, "day")
    authorized_amount = when(col("is_authorized"), col("amount"))
    amounts = settled_payments(payments.filter(is_in_range)).withColumns(
        {"authorized_amount": authorized_amount, "so_far": authorized_amount}
    )
    if first is not None or last is not None:
        out_of_range = non_null(payments, "merchant_id").filter(~is_in_range)
        amounts = amounts.unionByName(out_of_range, allowMissingColumns=True)
    return fill_series_gaps(
        amounts,
        "day",
        time="created_at",
        by=["merchant_id"],
        totals=["authorized_amount"],
        balances=["so_far"],
        first=first,
        last=last,
    ).withColumnRenamed("period", "day")


@takes_column_names
def daily_volume(
    payments: DataFrame, first: Bound = None, last: Bound = None
) -> DataFrame:
    """Return each merchant's ``authorized_amount`` and ``dod_change`` for every ``day`` in a range.

    Every merchant with a payment at any time and in any status gets the whole range. An omitted
    bound defaults to the day of that merchant's first or last payment.
    """
    dod_change = period_change("authorized_amount", ["merchant_id"], "day")
    return (
        _aggregate_daily_amounts(payments, first, last)
        .drop("so_far")
        .withColumn("dod_change", dod_change)
    )


@takes_column_names
def daily_trend(payments: DataFrame, window: int = 7) -> DataFrame:
    """Return each merchant's full ``daily_volume`` with a rolling average and ``ytd_amount``.

    Both are derived from differences of the running total, so the gap-filled days are sorted and
    scanned only once.
    """
    merchant_window = Window.partitionBy("merchant_id").orderBy("day")
    cumulative_window = merchant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_total = col("so_far")
    rolling_sum = running_total - lag(running_total, window, 0).over(merchant_window)
    days_in_window = least(row_number().over(merchant_window), lit(window))
    year_start_total = when(
        dayofyear("day") == 1, running_total - col("authorized_amount")
    )
    prior_years_total = coalesce(
        F.last(year_start_total, ignorenulls=True).over(cumulative_window), lit(0)
    )
    return _aggregate_daily_amounts(payments, None, None).select(
        "merchant_id",
        "day",
        "authorized_amount",
        period_change("authorized_amount", ["merchant_id"], "day").alias("dod_change"),
        safe_divide(rolling_sum, days_in_window).alias(f"rolling_{window}d_avg"),
        (running_total - prior_years_total).alias("ytd_amount"),
    )


@takes_column_names
def payer_cohorts(payments: DataFrame) -> DataFrame:
    """Group each merchant's payers by the month of their first authorized payment to it.

    Returns the columns of ``aggregate_cohorts`` with the summed ``base_amount``, and its running
    total divided by the cohort size as ``cumulative_ltv``.
    """
    cohort_kwargs = {"by": ["merchant_id"], "amounts": ["base_amount"]}
    authorized = settled_payments(payments.filter(col("status") == AUTHORIZED))
    cohort_activity = assign_cohorts(
        authorized, entity="customer_id", time="created_at", **cohort_kwargs
    )
    cumulative_amount = F.sum("base_amount").over(
        Window.partitionBy("merchant_id", "cohort").orderBy("age")
    )
    cohort_stats = aggregate_cohorts(cohort_activity, **cohort_kwargs)
    return cohort_stats.withColumn(
        "cumulative_ltv", safe_divide(cumulative_amount, "cohort_size")
    )
