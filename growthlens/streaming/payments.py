"""Current transaction state, maintained from out-of-order payments and gateway events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from growthlens.functions.clock import to_interval, time_bucket
from growthlens.operators.authorization import AUTHORIZED, is_finally_authorized
from growthlens.operators.quality import non_null
from growthlens.sources.store import Table, TableStore, partition_by_id_block
from growthlens.streaming.upserts import merge, upsert

CONFIRMATION_DEADLINE = timedelta(minutes=30)

_TRANSACTION_TABLE_OPTIONS = {
    "key": ("transaction_id",),
    "partitioning": partition_by_id_block("transaction_id"),
}

PAYMENT_STATUS = Table(
    "payment_status",
    "transaction_id bigint, first_time timestamp_ntz, final_time timestamp_ntz, "
    "is_authorized boolean, ever_authorized boolean",
    **_TRANSACTION_TABLE_OPTIONS,
)
UNCONFIRMED = Table(
    "unconfirmed_payments",
    "transaction_id bigint, merchant_id bigint, created_at timestamp_ntz",
    **_TRANSACTION_TABLE_OPTIONS,
)
# One row per payment. Until the payment arrives, one row per time slot with an authorization.
_MATCH_STATE = Table(
    "matching",
    f"{UNCONFIRMED.schema}, slot timestamp_ntz, confirmed boolean, earliest timestamp_ntz, "
    "latest timestamp_ntz",
    ("transaction_id", "slot"),
    partition_by_id_block("transaction_id"),
)


def _latest_status(statuses: DataFrame) -> DataFrame:
    authorized_time = when(col("is_authorized"), col("final_time"))
    return (
        statuses.groupBy("transaction_id")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("final_time").alias("final_time"),
            F.max(authorized_time).alias("authorized_time"),
            bool_or("ever_authorized").alias("ever_authorized"),
        )
        .withColumn("is_authorized", is_finally_authorized())
        .drop("authorized_time")
    )


def update_payment_status(store: TableStore, notices: DataFrame) -> None:
    """Merge a batch of gateway events into the status table by event time, not arrival order."""
    is_authorization = col("event_type").eqNullSafe(AUTHORIZED)
    statuses = non_null(notices, "event_time").select(
        "transaction_id",
        col("event_time").alias("first_time"),
        col("event_time").alias("final_time"),
        is_authorization.alias("is_authorized"),
        is_authorization.alias("ever_authorized"),
    )
    merge(store, PAYMENT_STATUS, _latest_status(statuses), _latest_status)


def union_payments_and_authorizations(
    payments: DataFrame, notices: DataFrame
) -> DataFrame:
    """Union both inputs of ``update_unconfirmed`` into one stream so they share a checkpoint."""
    created_payments = non_null(payments, "created_at").select(
        "transaction_id", "merchant_id", "created_at"
    )
    authorizations = non_null(notices, "event_time").filter(
        col("event_type") == AUTHORIZED
    )
    authorization_times = authorizations.select(
        "transaction_id",
        col("event_time").alias("earliest"),
        col("event_time").alias("latest"),
    )
    combined = created_payments.unionByName(
        authorization_times, allowMissingColumns=True
    )
    return combined.withColumn("confirmed", lit(False))


def _aggregate_by_slot(rows: DataFrame) -> DataFrame:
    """Deduplicate payments and keep their first and last authorization time in each time slot.

    A slot is as long as the deadline, so the confirmation window cannot fall strictly between
    those two timestamps.
    """
    slot = time_bucket(coalesce("created_at", "earliest"), CONFIRMATION_DEADLINE).alias(
        "slot"
    )
    return rows.groupBy("transaction_id", slot).agg(
        F.min("earliest").alias("earliest"),
        *[
            F.max(name).alias(name)
            for name in ("latest", "merchant_id", "created_at", "confirmed")
        ],
    )


def _match_authorizations(rows: DataFrame) -> DataFrame:
    """Match buffered authorizations to their payment and evict them once it has arrived."""
    transaction_window = Window.partitionBy("transaction_id")
    payment_time = col("opened")
    is_payment_missing = payment_time.isNull()
    confirmation_bounds = (
        payment_time,
        payment_time + to_interval(CONFIRMATION_DEADLINE),
    )
    is_on_time = col("earliest").between(*confirmation_bounds) | col("latest").between(
        *confirmation_bounds
    )
    return (
        _aggregate_by_slot(rows)
        .withColumn("opened", F.max("created_at").over(transaction_window))
        .withColumn(
            "confirmed",
            count_if(col("confirmed") | is_on_time).over(transaction_window) > 0,
        )
        .filter(col("created_at").isNotNull() | is_payment_missing)
        .withColumns(
            {
                name: when(is_payment_missing, col(name))
                for name in ("earliest", "latest")
            }
        )
    )


def update_unconfirmed(store: TableStore, rows: DataFrame) -> None:
    """Upsert payments not authorized by the deadline, and delete those confirmed by late data."""
    match_state = merge(
        store, _MATCH_STATE, rows, _match_authorizations, by=["transaction_id"]
    ).after
    upsert(
        store, UNCONFIRMED, non_null(match_state, "created_at"), delete=col("confirmed")
    )
