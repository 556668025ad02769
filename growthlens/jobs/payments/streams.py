"""Payment tables updated incrementally from incoming payments and gateway events.

Each job processes all available data, stops, and returns its table. Rerunning with the same
``out_dir`` resumes from where the previous run stopped or failed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthlens.jobs.report import format_report
from growthlens.operators.currency import validate_rates, convert_currency
from growthlens.sources.outputs import new_run_folder
from growthlens.sources.store import TableStore
from growthlens.sources.tables import FILES_PER_BATCH, read_table, stream_table
from growthlens.streaming import gateway, merchants, payments
from growthlens.streaming.runner import (
    LoadSource,
    apply_incremental_loads,
    process_available_into_store,
)


def stream_payment_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each transaction's current status, handling late and duplicate gateway events.

    If ``ever_authorized`` is true and ``is_authorized`` is false, a later event overrode the
    authorization.
    """
    store = TableStore(spark, out_dir or new_run_folder(spark, "stream_payment_status"))
    events = stream_table(spark, data_dir, "payment_events", files_per_batch)
    process_available_into_store(
        events.drop("reason_code", "received_at"), store, payments.update_payment_status
    )
    return store.read(payments.PAYMENT_STATUS)


def stream_gateway_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track gateway degradation as the failure rate over 24-hour windows sliding every 6 hours.

    Redelivered events, which differ only in arrival time, are deduplicated.
    """
    store = TableStore(spark, out_dir or new_run_folder(spark, "stream_gateway_health"))
    events = stream_table(spark, data_dir, "payment_events", files_per_batch)
    process_available_into_store(
        gateway.extract_notification_fields(events),
        store,
        gateway.update_gateway_health,
    )
    return store.read(gateway.GATEWAY_HEALTH)


def stream_unconfirmed_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of payments that the gateway did not authorize within 30 minutes.

    An event may arrive before its payment. A payment is added on arrival and removed once an
    authorization with an event time within the limit is received, however late it is delivered.
    """
    store = TableStore(
        spark, out_dir or new_run_folder(spark, "stream_unconfirmed_payments")
    )
    combined_stream = payments.union_payments_and_authorizations(
        stream_table(spark, data_dir, "payments", files_per_batch),
        stream_table(spark, data_dir, "payment_events", files_per_batch),
    )
    process_available_into_store(combined_stream, store, payments.update_unconfirmed)
    return store.read(payments.UNCONFIRMED)


def stream_merchant_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each merchant's attempts, authorizations and EUR volume over rolling 7-day windows.

    Windows are identified by ``last_day``, and only those containing a payment produce a row.
    Redelivered payments are deduplicated.
    """
    store = TableStore(
        spark, out_dir or new_run_folder(spark, "stream_merchant_volume")
    )
    rates = validate_rates(read_table(spark, data_dir, "fx_rates"))
    attempts = convert_currency(
        stream_table(spark, data_dir, "payments", files_per_batch), rates
    )
    facts = attempts.select(
        "transaction_id", "merchant_id", "created_at", "status", "base_amount"
    )
    process_available_into_store(facts, store, merchants.update_trailing_volume)
    return format_report(store.read(merchants.TRAILING_VOLUME))


def merchant_monthly_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 1), date(2026, 4, 1)),
) -> DataFrame:
    """Incrementally upsert the monthly merchant table; late events restate earlier months.

    Each load contains the payments created and the events received before its cutoff, and a final
    load contains the remainder. A payment that arrives after its cutoff has been processed is
    picked up by the next run.
    """
    store = TableStore(
        spark, out_dir or new_run_folder(spark, "merchant_monthly_upsert")
    )
    rates = validate_rates(read_table(spark, data_dir, "fx_rates"))
    attempts = convert_currency(read_table(spark, data_dir, "payments"), rates)
    events = read_table(spark, data_dir, "payment_events")
    sources = [
        LoadSource(attempts, "created_at", merchants.unbooked),
        LoadSource(events, "received_at"),
    ]
    apply_incremental_loads(sources, cutoffs, store, merchants.update_merchant_monthly)
    return format_report(store.read(merchants.MERCHANT_MONTHLY))
