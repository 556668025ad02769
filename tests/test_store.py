from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from growthlens.sources.store import Table, TableStore, partition_by_id_block
from growthlens.streaming import upserts
from growthlens.streaming.runner import LoadSource, apply_incremental_loads
from growthlens.streaming.sessions import SESSIONS, update_sessions
from tests.support import assert_rows, at, day, collect_rows

STOCK = Table(
    "stock",
    "id bigint, units bigint",
    ("id",),
    partition_by_id_block("id", block_size=10),
)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def send(frame):
    """Return a function that applies a write to the stock table as the store's next batch."""

    def apply_batch(store: TableStore, write_fn, rows: list[tuple], **options) -> None:
        batch_df = frame(STOCK.schema, rows)
        store.apply(
            store.last_batch + 1, lambda _: write_fn(store, STOCK, batch_df, **options)
        )

    return apply_batch


def count_rows_on_disk(directory: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def test_upsert_updates_deletes_and_writes_only_changed_rows(store, send, tmp_path):
    send(store, upserts.upsert, [(1, 5), (2, 5), (3, 5), (20, 5)])
    send(
        store,
        upserts.upsert,
        [(1, None), (2, 0), (3, 5), (4, 7)],
        delete=col("units") == 0,
    )
    assert_rows(store.read(STOCK), [(1, None), (3, 5), (4, 7), (20, 5)])
    # The four initial rows, new rows for keys 1 and 4, and tombstones for keys 1 and 2.
    assert count_rows_on_disk(tmp_path) == 8


@pytest.mark.parametrize(
    "change", [upserts.upsert, upserts.accumulate, upserts.insert_new]
)
def test_empty_batch_leaves_table_unchanged(store, send, change):
    for rows in ([], [(1, 5)], []):
        send(store, change, rows)
    assert_rows(store.read(STOCK), [(1, 5)])


def test_insert_new_skips_existing_keys_and_compacts_files(store, send):
    for key in range(1, 4):
        send(store, upserts.insert_new, [(0, key), (key, key)])
    assert_rows(store.read(STOCK), [(0, 1), (1, 1), (2, 2), (3, 3)])
    assert len(store.read(STOCK).inputFiles()) == 1


def test_small_deltas_are_compacted_without_rewriting_base_files(
    spark, store, send, tmp_path
):
    send(store, upserts.upsert, [(key, 1) for key in range(200)])
    base_files = set(store.read(STOCK).inputFiles())
    for units in (2, 0, 3, 0):
        reopened_store = TableStore(spark, store.folder)
        send(
            reopened_store,
            upserts.upsert,
            [(0, units), (1, units + 1)],
            delete=col("units") == 0,
        )
    assert_rows(reopened_store.read(STOCK), [(key, 1) for key in range(1, 200)])
    assert base_files <= set(reopened_store.read(STOCK).inputFiles())
    assert count_rows_on_disk(tmp_path) < 220


def test_failed_batch_is_not_committed_and_orphan_files_are_reported(
    spark, store, send
):
    def write_and_fail(store, table, df):
        store.write(table, df)
        raise OSError("disk full")

    send(store, upserts.upsert, [(1, 5)])
    with pytest.raises(OSError, match="disk full"):
        send(store, write_and_fail, [(2, 5)])
    for reader in (store, TableStore(spark, store.folder)):
        assert reader.last_batch == 0
        assert_rows(reader.read(STOCK), [(1, 5)])
        assert len(reader.unused_folders()) == 1


def test_concurrent_writer_cannot_commit_same_batch(spark, store, send):
    concurrent_writer = TableStore(spark, store.folder)
    send(store, upserts.upsert, [(1, 5)])
    with pytest.raises(FileExistsError):
        send(concurrent_writer, upserts.upsert, [(1, 6)])
    assert_rows(concurrent_writer.read(STOCK), [(1, 5)])


def test_cleanup_deletes_only_files_written_by_current_run(
    spark, store, send, tmp_path
):
    send(store, upserts.accumulate, [(1, 1)])
    (previous_run_dir,) = (tmp_path / "stock").iterdir()
    reopened_store = TableStore(spark, store.folder)
    for _ in range(3):
        send(reopened_store, upserts.accumulate, [(1, 1)])
    assert_rows(reopened_store.read(STOCK), [(1, 4)])
    assert previous_run_dir in map(Path, reopened_store.unused_folders())
    assert len(list((tmp_path / "stock").iterdir())) == 3
    assert not list((tmp_path / "staging").iterdir())


def test_late_event_merges_sessions_across_months(frame, store):
    batches = [
        ["2025-06-01 10:00", "2025-12-31 23:45", "2026-01-01 00:45"],
        ["2026-01-01 00:15"],
    ]
    for batch_id, event_times in enumerate(batches):
        events = frame(
            "user_id bigint, event_time timestamp_ntz",
            [(1, time) for time in event_times],
        )
        store.apply(batch_id, update_sessions, events)
    assert_rows(
        store.read(SESSIONS),
        [
            (1, at("2025-06-01 10:00"), at("2025-06-01 10:00"), 1),
            (1, at("2025-12-31 23:45"), at("2026-01-01 00:45"), 3),
        ],
    )
    # Three initial sessions, two tombstones, and the merged session.
    assert count_rows_on_disk(Path(store.folder)) == 6


def test_closed_loads_are_applied_once_and_open_load_on_every_run(frame, store):
    arrivals = [(1, "2025-12-31"), (2, "2026-01-01"), (3, "2026-02-01"), (4, None)]
    sources = [LoadSource(frame("id int, arrived date", arrivals), "arrived")]
    applied_loads = []

    def record_load(_, df):
        applied_loads.append(sorted(key for key, _ in collect_rows(df)))

    apply_incremental_loads(sources, [day("2026-01-01")], store, record_load)
    assert applied_loads == [[1], [2, 3, 4]]
    apply_incremental_loads(
        sources, [day("2026-02-01"), day("2026-01-01")], store, record_load
    )
    assert applied_loads[2:] == [[2], [3, 4]]
