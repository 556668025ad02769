"""Payment authorization jobs. A payment's latest gateway event determines its final status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report, write_model_metrics
from growthlens.models.authorization import predict_authorization
from growthlens.models.evaluation import evaluate_classifier
from growthlens.operators import authorization
from growthlens.operators.authorization import unique_payments
from growthlens.operators.currency import (
    validate_rates,
    summarize_missing_rates,
    convert_currency,
)
from growthlens.operators.quality import non_null
from growthlens.sources.outputs import new_run_folder, write_table
from growthlens.sources.tables import read_table


def _load_payments_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    payments = unique_payments(read_table(spark, data_dir, "payments"))
    return payments, read_table(spark, data_dir, "payment_events")


def _load_raw_payments_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = validate_rates(read_table(spark, data_dir, "fx_rates"))
    return convert_currency(read_table(spark, data_dir, "payments"), rates)


def _load_deduplicated_payments_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_payments(_load_raw_payments_eur(spark, data_dir))


def payment_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final authorization status and its time for each transaction in the gateway log.

    An authorization wins a tie on the latest event time, but any later event overrides it.
    """
    events = non_null(read_table(spark, data_dir, "payment_events"), "event_time")
    return authorization.final_status(events).drop("authorized_time")


def payment_status_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build each transaction's status history with validity intervals for point-in-time queries.

    Writes ``status_history``.
    """
    output_dir = out_dir or new_run_folder(spark, "payment_status_history")
    history = authorization.status_history(
        read_table(spark, data_dir, "payment_events")
    )
    return write_table(history, f"{output_dir}/status_history")


def currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to EUR at the exchange rate for its creation date.

    The converted amount is null if the rate is missing; there is no fallback to another date. EUR
    payments need no rate. The job fails if the rate table contains conflicting rates.
    """
    return format_report(
        _load_deduplicated_payments_eur(spark, data_dir).select(
            "transaction_id",
            "merchant_id",
            "created_at",
            "amount",
            "currency",
            "base_amount",
        )
    )


def unconverted_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume excluded from EUR totals because of missing exchange rates.

    Estimates use the most recent prior rate with no age limit; ``max_rate_age_days`` shows how
    stale that rate is.
    """
    rates = validate_rates(read_table(spark, data_dir, "fx_rates"))
    summary = summarize_missing_rates(
        convert_currency(read_table(spark, data_dir, "payments"), rates), rates
    )
    return format_report(summary, estimated_base_amount="estimated_eur")


def _load_merchant_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "payment_events")
    return authorization.authorization_summary(
        _load_deduplicated_payments_eur(spark, data_dir), events
    )


def merchant_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts, final authorizations and their rate and EUR volume per merchant-month."""
    return format_report(_load_merchant_monthly_summary(spark, data_dir))


def authorization_rate_drop(
    spark: SparkSession, data_dir: str, *, threshold_pp: float = 5.0
) -> DataFrame:
    """Return the merchant-months in which the authorization rate fell by more than the threshold."""
    changes = authorization.compute_rate_changes(
        _load_merchant_monthly_summary(spark, data_dir), threshold_pp
    )
    return authorization.filter_rate_drops(changes)


def payment_authorization_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold_pp: float = 5.0,
) -> DataFrame:
    """Report monthly authorization metrics per merchant, flagging month-over-month rate drops.

    Writes ``merchant_monthly`` and the derived alert table ``authorization_drops``.
    """
    output_dir = out_dir or new_run_folder(spark, "payment_authorization_report")
    monthly = write_table(
        _load_merchant_monthly_summary(spark, data_dir),
        f"{output_dir}/merchant_monthly",
    )
    changes = authorization.compute_rate_changes(monthly, threshold_pp)
    write_table(
        authorization.filter_rate_drops(changes), f"{output_dir}/authorization_drops"
    )
    return format_report(changes)


def authorization_drop_drivers(
    spark: SparkSession, data_dir: str, *, threshold_pp: float = 5.0
) -> DataFrame:
    """Break down each authorization rate drop by payment method to identify its drivers.

    Each method's unauthorized payments are expressed in percentage points of the merchant's total
    attempts, for the month of the drop and the previous month. The per-method changes sum to the
    overall drop.
    """
    payments, events = _load_payments_and_events(spark, data_dir)
    return authorization.drop_breakdown(
        payments, events, "payment_method", threshold_pp
    )


def authorization_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute authorization rates by month, payment method and merchant country, with subtotals."""
    attempts = authorization.get_merchant_attempts(
        authorization.with_outcome(*_load_payments_and_events(spark, data_dir))
    )
    countries = read_table(spark, data_dir, "merchants").select(
        "merchant_id", "country"
    )
    return authorization.build_rate_cube(
        attempts, countries, ["month", "payment_method", "country"]
    )


def volume_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a naive join of payments to authorization events inflates volume.

    Explains why dashboard totals can exceed finance's: the join fans out to one row per
    authorization event, and also includes authorizations that later failed.
    """
    return format_report(
        authorization.fanout_audit(*_load_payments_and_events(spark, data_dir))
    )


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovered payments and time to recovery by payment method and first failure reason.

    Shows which failures are worth retrying. A payment counts as recovered if its final status is
    authorized.
    """
    return authorization.retry_recovery(
        *_load_payments_and_events(spark, data_dir), "payment_method"
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile settlement with the gateway log, returning each mismatch and its issue type.

    Lists transactions for finance to review: those missing from one source, with an unknown status,
    or with conflicting outcomes.
    """
    return authorization.reconcile(*_load_payments_and_events(spark, data_dir))


def authorization_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = date(2026, 1, 1),
) -> DataFrame:
    """Predict the authorization probability at creation time for payments on or after the cutoff.

    Writes ``quality``, which holds evaluation metrics against the held-out outcomes.
    """
    events = read_table(spark, data_dir, "payment_events")
    payments = authorization.with_outcome(
        _load_deduplicated_payments_eur(spark, data_dir), events
    )
    predictions = predict_authorization(
        payments, read_table(spark, data_dir, "merchants"), cutoff
    )
    metrics = evaluate_classifier(predictions, "probability", "is_authorized")
    write_model_metrics(
        metrics, out_dir or new_run_folder(spark, "authorization_prediction")
    )
    return predictions
