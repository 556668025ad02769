"""Test that streams and incremental loads converge to the batch result.

This must hold regardless of arrival order, batch boundaries and failures.
"""

import os
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from growthlens.jobs.payments import streams as payment_jobs
from growthlens.jobs.product import streams as product_jobs
from growthlens.jobs.supply import streams as supply_jobs
from growthlens.sources.files import Files
from growthlens.sources.store import TableStore
from growthlens.sources.tables import SCHEMAS
from growthlens.streaming import ingest
from growthlens.streaming.ingest import DatedTable, EventLandingZone
from tests import awkward
from tests.support import (
    arrow_table,
    assert_matches_sql_definition,
    assert_rows,
    day,
    query_tables,
    collect_rows,
    precompute_in_threads,
)

STREAMED_TABLES = {
    product_jobs.stream_activation: ["user_events"],
    product_jobs.stream_daily_active_users: ["user_events"],
    product_jobs.stream_funnel_progress: ["user_events"],
    product_jobs.stream_sessions: ["user_events"],
    payment_jobs.stream_gateway_health: ["payment_events"],
    payment_jobs.stream_merchant_volume: ["payments"],
    payment_jobs.stream_payment_status: ["payment_events"],
    payment_jobs.stream_unconfirmed_payments: ["payments", "payment_events"],
    supply_jobs.stream_stockout_watch: ["inventory"],
}
LOAD_JOBS = [product_jobs.cohort_table_refresh, payment_jobs.merchant_monthly_upsert]


def job_name(job) -> str:
    return job.__name__


class PowerCut(Exception):
    pass


class IncrementalFeed:
    """Raw test tables, with each streamed table delivered as four files of randomly ordered rows."""

    def __init__(self, data_dir: Path, streamed_tables: list[str]):
        self.rows = awkward.tables(seed=2)
        self.streamed = streamed_tables
        self.data_dir = awkward.write_tables(
            data_dir, self.rows, as_empty_folders=streamed_tables
        )
        for name in streamed_tables:
            Random(3).shuffle(self.rows[name])

    def deliver(self, *parts: int) -> None:
        for name in self.streamed:
            for part in parts:
                table = arrow_table(SCHEMAS[name], self.rows[name][part::4])
                pq.write_table(table, f"{self.data_dir}/{name}.parquet/{part}.parquet")


@pytest.fixture(scope="module")
def power_cuts():
    """Yield a dict mapping (store path, batch ID) to a failure "before" or "after" the commit.

    Each injected failure is raised once, after all of the batch's data has been written.
    """
    planned_failures = {}
    original_publish = Files.publish_text

    def publish_or_fail(fs: Files, path: str, text: str) -> None:
        failure_point = planned_failures.pop(
            (Path(path).parents[1], int(Path(path).stem)), None
        )
        if failure_point != "before":
            original_publish(fs, path, text)
        if failure_point:
            raise PowerCut

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Files, "publish_text", publish_or_fail)
        yield planned_failures


@pytest.fixture(scope="module")
def rough_runs(request, spark, tmp_path_factory, power_cuts):
    root = tmp_path_factory.mktemp("streams")

    def run_with_failures(job) -> None:
        feed = IncrementalFeed(root / f"{job_name(job)}-data", STREAMED_TABLES[job])
        out_dir = root / job_name(job)
        run_job = partial(
            job, spark, feed.data_dir, out_dir=str(out_dir), files_per_batch=1
        )

        feed.deliver(0)
        assert_matches_sql_definition(job, run_job(), feed.data_dir)

        feed.deliver(1, 2, 3)
        for batch_id, failure_point in [(1, "before"), (2, "after")]:
            power_cuts[out_dir, batch_id] = failure_point
            with pytest.raises(StreamingQueryException, match="PowerCut"):
                run_job()
        assert_matches_sql_definition(job, run_job(), feed.data_dir)
        assert TableStore(spark, str(out_dir)).last_batch == 3

    yield from precompute_in_threads(request, run_with_failures)


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="inventory.parquet"):
        supply_jobs.stream_stockout_watch(spark, str(tmp_path))


def test_store_and_checkpoint_mismatch_raises(spark, awkward_dir, tmp_path):
    TableStore(spark, str(tmp_path)).apply(7, lambda store: None)
    with pytest.raises(
        StreamingQueryException, match="at batch 0, but its tables are at 7"
    ):
        supply_jobs.stream_stockout_watch(spark, awkward_dir, out_dir=str(tmp_path))


def test_ingest_writes_each_event_exactly_once_after_crash(spark, tmp_path):
    job = product_jobs.stream_event_ingest
    out_dir = tmp_path / "out"
    feed = IncrementalFeed(tmp_path / "data", ["user_events"])
    feed.deliver(0, 1, 2, 3)

    def run_job():
        return job(spark, feed.data_dir, out_dir=str(out_dir), files_per_batch=2)

    original_append = DatedTable.append_unseen

    def append_and_fail(table, events, partition_sizes):
        original_append(table, events, partition_sizes)
        raise PowerCut

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DatedTable, "append_unseen", append_and_fail)
        with pytest.raises(StreamingQueryException, match="PowerCut"):
            run_job()
    assert_matches_sql_definition(job, run_job(), feed.data_dir)

    landing_zone = EventLandingZone(spark, str(out_dir))
    events = collect_rows(
        query_tables(feed.data_dir, "SELECT DISTINCT * FROM user_events")
    )
    quarantine_reasons = {
        (True, False): "missing_user_id",
        (False, True): "missing_event_time",
        (True, True): "missing_user_id_and_event_time",
    }
    classified = [
        (row, quarantine_reasons.get((row[1] is None, row[3] is None)))
        for row in events
    ]
    accepted = [(*row, row[3].date()) for row, reason in classified if not reason]
    assert_rows(landing_zone.accepted.read(), accepted)
    quarantined = [(*row, reason) for row, reason in classified if reason]
    assert_rows(landing_zone.quarantine.read().drop("received_month"), quarantined)
    partition_dirs = {
        path.name for path in (out_dir / "events").iterdir() if path.is_dir()
    }
    assert partition_dirs == {f"event_date={row[-1]}" for row in accepted}


def make_raw_event(
    event_id: int, user_id: int | None, event_time: str | None, received_at: str | None
) -> tuple:
    return event_id, user_id, None, event_time, None, None, received_at


def test_ingest_does_not_rescan_batch_for_quarantine(spark, frame, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    events = [
        make_raw_event(key, key or None, "2026-01-01", "2026-01-01")
        for key in range(10)
    ]
    events_df = frame(SCHEMAS["user_events"], events).coalesce(1)
    landing_zone = EventLandingZone(spark, str(tmp_path))
    landing_zone.land(events_df.rdd.map(count_read).toDF(events_df.schema))
    assert rows_read.value == 2 * len(events)
    assert_rows(landing_zone.arrivals(), [(day("2026-01-01"), 9, 1, 0)])


def test_ingest_handles_empty_batches_null_timestamps_and_heavy_duplication(
    spark, frame, tmp_path
):
    null_event = make_raw_event(1, None, None, None)
    repeated_events = [
        make_raw_event(2, 7, "2026-01-01", "2026-01-03"),
        make_raw_event(3, 7, None, "2026-01-03"),
    ]
    landing_zone = EventLandingZone(spark, str(tmp_path))
    for events in ([], [null_event] * 2, repeated_events * 1500):
        landing_zone.land(frame(SCHEMAS["user_events"], events))
    assert_rows(
        landing_zone.arrivals(), [(None, 0, 1, 0), (day("2026-01-03"), 1, 1, 1)]
    )


def test_ingest_deduplicates_redeliveries_beyond_counted_dates_limit(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "_COUNTED_DATES", 4)
    events = [
        make_raw_event(key, 7, f"2026-01-{key:02}", "2026-02-01")
        for key in range(1, 21)
    ]
    landing_zone = EventLandingZone(spark, str(tmp_path))
    for _ in range(2):
        landing_zone.land(frame(SCHEMAS["user_events"], events))
    assert_rows(landing_zone.arrivals(), [(day("2026-02-01"), 20, 0, 20)])


def test_ingest_does_not_commit_temporary_files_from_killed_run(spark, frame, tmp_path):
    schema = "event_id bigint, day date"
    orphan_dir = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202601010000_0001_m_000000"
        / "day=2026-01-01"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("event_id bigint", [(1,)]), orphan_dir / "part-0.parquet"
    )

    table = DatedTable(spark, str(tmp_path), "event_id bigint", "day")
    table.append_unseen(frame(schema, [(1, "2026-01-01")]), {"2026-01-01": 1})
    assert_rows(table.read(), [(1, day("2026-01-01"))])


def test_large_date_partition_is_written_by_multiple_tasks(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "ROWS_PER_FILE", 10)
    events = [(key, "2026-01-01" if key < 100 else "2026-01-02") for key in range(105)]
    table = DatedTable(spark, str(tmp_path), "event_id bigint", "day")
    partition_sizes = {"2026-01-01": 100, "2026-01-02": 5}
    table.append_unseen(frame("event_id bigint, day date", events), partition_sizes)
    assert len(list(tmp_path.glob("day=2026-01-01/part-*"))) > 2
    assert len(list(tmp_path.glob("day=2026-01-02/part-*"))) == 1
    assert table.read().count() == len(events)
