"""Merchant metrics, updated incrementally and restated by late payments and gateway events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, when

from growthlens.functions.numbers import total
from growthlens.functions.periods import truncate_to_period
from growthlens.operators import authorization
from growthlens.operators.calendar import explode_periods
from growthlens.operators.merchants import settled_payments
from growthlens.operators.quality import non_null
from growthlens.sources.store import (
    Table,
    TableStore,
    partition_by_id_block,
    partition_by_month,
)
from growthlens.streaming.upserts import accumulate, insert_new, merge

TRAILING_DAYS = 7

TRAILING_VOLUME = Table(
    "trailing_volume",
    "merchant_id bigint, last_day date, attempted_transactions bigint, "
    "authorized_transactions bigint, volume_eur decimal(38,8)",
    ("merchant_id", "last_day"),
    partition_by_month("last_day"),
)
_COUNTED_PAYMENTS = Table(
    "counted_payments",
    "transaction_id bigint, merchant_id bigint, day date, is_authorized boolean, "
    "base_amount decimal(31,8)",
    ("transaction_id",),
    partition_by_id_block("transaction_id"),
)

MERCHANT_MONTHLY = Table(
    "merchant_monthly",
    "merchant_id bigint, month date, attempted_transactions bigint, "
    "authorized_transactions bigint, authorization_rate double, processed_volume decimal(38,8)",
    ("merchant_id", "month"),
    partition_by_month("month"),
)
# Per-transaction state; either the payment or its gateway events may not have arrived yet.
_LEDGER = Table(
    "ledger",
    "transaction_id bigint, merchant_id bigint, month date, base_amount decimal(31,8), "
    "final_time timestamp_ntz, authorized_time timestamp_ntz",
    ("transaction_id",),
    partition_by_id_block("transaction_id"),
)


def update_trailing_volume(store: TableStore, payments: DataFrame) -> None:
    """Add new payments with a ``base_amount`` to each trailing 7-day window that contains them."""
    dated_payments = non_null(payments, "created_at").withColumn(
        "day", truncate_to_period("created_at", "day")
    )
    payment_facts = settled_payments(dated_payments).select(
        "transaction_id", "merchant_id", "day", "is_authorized", "base_amount"
    )
    daily_totals = (
        insert_new(store, _COUNTED_PAYMENTS, payment_facts)
        .groupBy("merchant_id", "day")
        .agg(
            count("*").alias("attempted_transactions"),
            count_if("is_authorized").alias("authorized_transactions"),
            total(when(col("is_authorized"), col("base_amount"))).alias("volume_eur"),
        )
        # Partition by merchant so the exploded rows (seven per day) are summed without a shuffle.
        .repartition("merchant_id")
    )
    last_window_end = date_add("day", TRAILING_DAYS - 1)
    window_deltas = explode_periods(
        daily_totals, col("day"), last_window_end, "day", "last_day"
    )
    accumulate(store, TRAILING_VOLUME, window_deltas.drop("day"))


def _aggregate_by_transaction(entries: DataFrame) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name) for name in entries.columns if name != "transaction_id"
    ]
    return entries.groupBy("transaction_id").agg(*max_exprs)


def _ledger_monthly_totals(ledger: DataFrame) -> DataFrame:
    attempts = non_null(ledger, "merchant_id")
    is_authorized = authorization.is_finally_authorized()
    return authorization.aggregate_monthly_totals(
        attempts.withColumn("is_authorized", is_authorized)
    )


def _reaggregate_monthly_totals(months: DataFrame) -> DataFrame:
    metric_cols = (
        "attempted_transactions",
        "authorized_transactions",
        "processed_volume",
    )
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    return authorization.with_authorization_rate(
        months.groupBy("merchant_id", "month").agg(*sum_exprs)
    )


def unbooked(store: TableStore, payments: DataFrame) -> DataFrame:
    """Return the payments that ``update_merchant_monthly`` has not recorded in the ledger yet."""
    recorded_payments = non_null(store.read(_LEDGER), "merchant_id")
    return payments.join(recorded_payments, "transaction_id", "left_anti")


def update_merchant_monthly(
    store: TableStore, payments: DataFrame, notices: DataFrame
) -> None:
    """Apply a batch of payments with a ``base_amount`` and gateway events to the monthly table.

    For each affected transaction, the old contribution is subtracted and the new one is added.
    Only merchant-months with a nonzero delta are upserted, regardless of their age.
    """
    attempts = authorization.get_merchant_attempts(payments).select(
        "transaction_id", "merchant_id", "month", "base_amount"
    )
    event_time = col("event_time")
    outcomes = notices.select(
        "transaction_id",
        event_time.alias("final_time"),
        when(col("event_type") == authorization.AUTHORIZED, event_time).alias(
            "authorized_time"
        ),
    )
    entries = _aggregate_by_transaction(
        attempts.unionByName(outcomes, allowMissingColumns=True)
    )
    ledger_changes = merge(store, _LEDGER, entries, _aggregate_by_transaction)
    deltas = ledger_changes.net(_ledger_monthly_totals, MERCHANT_MONTHLY.key)
    merge(
        store,
        MERCHANT_MONTHLY,
        authorization.with_authorization_rate(deltas),
        _reaggregate_monthly_totals,
    )
