"""Merchant health metrics from settlement data. Only amounts labelled EUR are converted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report
from growthlens.operators import merchants
from growthlens.operators.currency import validate_rates, convert_currency
from growthlens.sources.outputs import new_run_folder, write_table
from growthlens.sources.tables import read_table

_DEFAULT_START_DATE = date(2024, 3, 1)
_DEFAULT_END_DATE = date(2024, 3, 6)


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def _load_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    merchants_df = read_table(spark, data_dir, "merchants")
    return merchants.status_totals(_load_payments(spark, data_dir), merchants_df)


def merchant_authorized_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's authorized payment count and amount, largest first."""
    return format_report(
        merchants.authorized_totals(_load_status_totals(spark, data_dir))
    )


def merchant_status_rates(
    spark: SparkSession, data_dir: str, *, min_count: int = 3
) -> DataFrame:
    """Compute authorization, chargeback and refund percentages per merchant.

    Merchants with fewer than ``min_count`` payments are excluded.
    """
    return merchants.status_rates(_load_status_totals(spark, data_dir), min_count)


def top_merchant_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant with the largest authorized amount in each country."""
    return format_report(
        merchants.top_merchants(_load_status_totals(spark, data_dir), "country")
    )


def merchant_health_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_count: int = 3,
) -> DataFrame:
    """Report authorized totals and status rates per merchant, flagging each country's top merchant.

    Writes ``status_totals`` and the derived tables ``authorized_totals``, ``status_rates`` and
    ``top_merchants``.
    """
    output_dir = out_dir or new_run_folder(spark, "merchant_health_report")
    totals = write_table(
        _load_status_totals(spark, data_dir), f"{output_dir}/status_totals"
    )
    write_table(merchants.authorized_totals(totals), f"{output_dir}/authorized_totals")
    write_table(merchants.status_rates(totals, min_count), f"{output_dir}/status_rates")
    top_merchants = write_table(
        merchants.top_merchants(totals, "country"), f"{output_dir}/top_merchants"
    )
    return format_report(merchants.merchant_health(totals, top_merchants, min_count))


def chargeback_watchlist(
    spark: SparkSession, data_dir: str, *, percent: int = 1, min_months: int = 2
) -> DataFrame:
    """Find runs of consecutive months in which a merchant's chargeback rate breached the limit."""
    return merchants.chargeback_spells(
        _load_payments(spark, data_dir), percent, min_months
    )


def daily_volume_change(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = _DEFAULT_START_DATE,
    last: date = _DEFAULT_END_DATE,
    merchant_id: int | None = None,
) -> DataFrame:
    """Compute each merchant's daily authorized amount and day-over-day change for a date range.

    Missing days are zero-filled, so the change is always relative to the previous calendar day; it
    is null on the first day. Merchants with payments only outside the range are also included. Set
    ``merchant_id`` to filter to a single merchant.
    """
    payments = _load_payments(spark, data_dir)
    if merchant_id is not None:
        payments = payments.filter(payments.merchant_id == merchant_id)
    return format_report(merchants.daily_volume(payments, first, last))


def daily_volume_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = _DEFAULT_START_DATE,
    last: date = _DEFAULT_END_DATE,
    merchant_id: int | None = None,
) -> DataFrame:
    """Compute each merchant's daily authorized amount for a date range, zero-filling gaps."""
    daily_volume = daily_volume_change(
        spark, data_dir, first=first, last=last, merchant_id=merchant_id
    )
    return daily_volume.drop("dod_change")


def merchant_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's daily volume, change, 7-day moving average and year-to-date total.

    The series covers every day from the merchant's first payment to its last, with missing days
    zero-filled.
    """
    return format_report(merchants.daily_trend(_load_payments(spark, data_dir)))


def merchant_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative EUR volume per payer for each merchant's payer cohorts.

    A payer's cohort is the month of their first authorized payment at that merchant. Payments with
    no exchange rate don't contribute to EUR volume.
    """
    rates = validate_rates(read_table(spark, data_dir, "fx_rates"))
    cohorts = merchants.payer_cohorts(
        convert_currency(_load_payments(spark, data_dir), rates)
    )
    return format_report(
        cohorts,
        cohort="cohort_month",
        retained="retained_customers",
        base_amount="volume_eur",
    )
