"""Streaming jobs that incrementally update product tables.

Each job processes all available data, stops, and returns its table. Rerunning with the same
``out_dir`` resumes from where the previous run stopped or failed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthlens.jobs.product.events import FILE_CREATED, FILE_SHARED, PURCHASE_FUNNEL
from growthlens.sources.outputs import new_run_folder
from growthlens.sources.store import TableStore
from growthlens.sources.tables import FILES_PER_BATCH, read_table, stream_table
from growthlens.streaming import activity
from growthlens.streaming.activation import ActivationTracker
from growthlens.streaming.funnels import FunnelTracker
from growthlens.streaming.ingest import EventLandingZone
from growthlens.streaming.runner import (
    LoadSource,
    apply_incremental_loads,
    process_available,
    process_available_into_store,
)
from growthlens.streaming.sessions import SESSIONS, update_sessions


def _select_user_activity(events: DataFrame) -> DataFrame:
    return events.select("user_id", "event_time")


def _select_events_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    filtered_events = events.filter(col("event_type").isin(*event_types))
    return filtered_events.select("user_id", "event_time", "event_type")


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest deduplicated events, partitioned by event date, and return daily arrival counts.

    Writes the plain Parquet tables ``events`` and ``quarantine``. Events with a null user ID or
    timestamp are quarantined. An event is late if it arrives more than 24 hours after its event
    time.
    """
    output_path = out_dir or new_run_folder(spark, "stream_event_ingest")
    landing_zone = EventLandingZone(spark, output_path)
    events = stream_table(spark, data_dir, "user_events", files_per_batch)
    process_available(
        events, output_path, lambda batch_df, _: landing_zone.land(batch_df)
    )
    return landing_zone.arrivals()


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain open and closed sessions, extending and merging them as late events arrive.

    An event that bridges two stored sessions merges them into one row. Events are not
    deduplicated.
    """
    store = TableStore(spark, out_dir or new_run_folder(spark, "stream_sessions"))
    events = stream_table(spark, data_dir, "user_events", files_per_batch)
    process_available_into_store(_select_user_activity(events), store, update_sessions)
    return store.read(SESSIONS)


def stream_daily_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain exact daily active and new user counts, restating past days for late events.

    A late event can also move a user's first-seen date, which changes ``new_users`` on two dates.
    Days without events have no row.
    """
    store = TableStore(
        spark, out_dir or new_run_folder(spark, "stream_daily_active_users")
    )
    events = stream_table(spark, data_dir, "user_events", files_per_batch)
    process_available_into_store(
        _select_user_activity(events), store, activity.update_daily_users
    )
    return store.read(activity.DAILY_USERS)


def stream_funnel_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the time at which each user reached each step of the sequential purchase funnel.

    Returns one row per user who viewed a product, for abandoned cart follow-up. The timestamp is
    null for steps not yet reached.
    """
    store = TableStore(
        spark, out_dir or new_run_folder(spark, "stream_funnel_progress")
    )
    tracker = FunnelTracker(
        PURCHASE_FUNNEL, ["view_time", "cart_time", "purchase_time"]
    )
    events = stream_table(spark, data_dir, "user_events", files_per_batch)
    process_available_into_store(
        _select_events_by_type(events, *PURCHASE_FUNNEL.steps), store, tracker.update
    )
    return store.read(tracker.table)


def stream_activation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track when each registered user first created and shared a file in their first week.

    A row is inserted on the user's first qualifying event, and ``activated_at`` is set once both
    actions have occurred.
    """
    store = TableStore(spark, out_dir or new_run_folder(spark, "stream_activation"))
    users = read_table(spark, data_dir, "app_users")
    tracker = ActivationTracker(
        users, {"first_created": FILE_CREATED, "first_shared": FILE_SHARED}
    )
    events = stream_table(spark, data_dir, "user_events", files_per_batch)
    process_available_into_store(
        _select_events_by_type(events, FILE_CREATED, FILE_SHARED), store, tracker.update
    )
    return store.read(tracker.table)


def cohort_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 1, 1), date(2026, 4, 1)),
) -> DataFrame:
    """Build the cohort retention table incrementally.

    Runs one load for the events received before each cutoff, then a final load for the remainder.
    Late events can reassign users to earlier cohorts.
    """
    store = TableStore(spark, out_dir or new_run_folder(spark, "cohort_table_refresh"))
    events = read_table(spark, data_dir, "user_events")
    apply_incremental_loads(
        [LoadSource(events, "received_at")],
        cutoffs,
        store,
        activity.update_cohort_retention,
    )
    return store.read(activity.RETENTION)
