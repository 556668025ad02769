"""Incremental sessionization, where late events can extend or merge stored sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame

from growthlens.operators.runs import merge_runs
from growthlens.operators.sessions import SESSION_GAP, build_partial_sessions
from growthlens.sources.store import Table, TableStore, partition_by_month
from growthlens.streaming.upserts import replace_rows

_MAX_MONTH_SENTINEL = 10**8

SESSIONS = Table(
    "sessions",
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint",
    ("user_id", "session_start"),
    partition_by_month("session_end"),
)


def update_sessions(
    store: TableStore, events: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Merge a batch of events into the stored sessions of the affected users.

    A stored session summarizes its events, so raw events are not retained. Sessions that ended
    more than ``gap`` before the batch's earliest event cannot change, so earlier month partitions
    are pruned.
    """

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return merge_runs(
            sessions, ["user_id"], "session_start", "session_end", gap, ["event_count"]
        )

    partial_sessions = build_partial_sessions(events, gap).drop("slot")
    if not store.holds(SESSIONS):
        store.write(SESSIONS, merge_sessions(partial_sessions))
        return
    lookback_partitioning = partition_by_month(
        f"session_start - make_dt_interval(0, 0, 0, {gap.total_seconds()})"
    )
    batch = store.stage(partial_sessions, SESSIONS, lookback_partitioning.number)
    partitions_to_scan = range(
        min(batch.partitions, default=_MAX_MONTH_SENTINEL), _MAX_MONTH_SENTINEL
    )
    stored_sessions = store.look_up(
        SESSIONS, batch._replace(partitions=partitions_to_scan), by=["user_id"]
    )
    replace_rows(
        store,
        SESSIONS,
        stored_sessions,
        merge_sessions(stored_sessions.unionByName(batch.rows)),
    )
