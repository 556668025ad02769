"""Payment gateway failure rate over a sliding window of deduplicated notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window, xxhash64

from growthlens.functions.numbers import safe_divide
from growthlens.operators.authorization import AUTHORIZED, FAILED
from growthlens.operators.quality import non_null
from growthlens.sources.store import Table, TableStore, partition_by_month
from growthlens.streaming.upserts import insert_new, merge

GATEWAY_HEALTH = Table(
    "gateway_health",
    "window_start timestamp_ntz, window_end timestamp_ntz, notices bigint, authorized bigint, "
    "failed bigint, failure_rate double",
    ("window_start",),
)
# ``content`` is a hash of the event type and reason code, as the latter may be a long raw response.
_COUNTED_NOTIFICATIONS = Table(
    "counted_notices",
    "transaction_id bigint, event_time timestamp_ntz, content bigint, authorized int, failed int",
    ("transaction_id", "event_time", "content"),
    partition_by_month("event_time"),
)


def extract_notification_fields(notifications_df: DataFrame) -> DataFrame:
    """Select the deduplication key (covering all fields but ``received_at``) and outcome flags."""
    event_type = col("event_type")
    reason = col("reason_code")
    return non_null(notifications_df, "event_time").select(
        "transaction_id",
        "event_time",
        xxhash64(event_type, event_type.isNull(), reason, reason.isNull()).alias(
            "content"
        ),
        event_type.eqNullSafe(AUTHORIZED).cast("int").alias("authorized"),
        event_type.eqNullSafe(FAILED).cast("int").alias("failed"),
    )


def _aggregate_by_window(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("notices", "authorized", "failed")
    ]
    totals_df = counts.groupBy("window_start", "window_end").agg(*sum_exprs)
    return totals_df.withColumn(
        "failure_rate", safe_divide("failed", expr("authorized + failed"))
    )


def update_gateway_health(
    store: TableStore,
    facts: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> None:
    """Deduplicate a batch of notifications and add the new ones to their event-time windows.

    ``facts`` is the output of ``extract_notification_fields``. ``failure_rate`` is the share of
    failures among authorized and failed notifications.
    """
    inserted_df = insert_new(store, _COUNTED_NOTIFICATIONS, facts.distinct())
    counts = inserted_df.withColumn(
        "window", window("event_time", length, slide)
    ).withColumns(
        {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "notices": lit(1),
        }
    )
    merge(store, GATEWAY_HEALTH, _aggregate_by_window(counts), _aggregate_by_window)
