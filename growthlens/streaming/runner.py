"""Runners that apply an update function to streaming micro-batches or incremental loads."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthlens.sources.store import TableStore


def process_available(
    stream: DataFrame, folder: str, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Process all input that has arrived since the last checkpoint in ``folder``, then stop.

    Filters and projections in ``batch_handler`` are not pushed down to the file scan, so apply
    them to the stream beforehand.
    """
    query = (
        stream.writeStream.foreachBatch(batch_handler)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_into_store(
    stream: DataFrame,
    store: TableStore,
    update_fn: Callable[[TableStore, DataFrame], None],
) -> None:
    """Run ``process_available`` and apply each micro-batch to the store.

    A micro-batch that Spark replays after a crash is applied exactly once.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == store.last_batch + 1:
            store.apply(batch_id, update_fn, batch_df)
        elif batch_id != store.last_batch:
            raise RuntimeError(
                f"the checkpoint in {store.folder} is at batch {batch_id}, but its tables are at "
                f"{store.last_batch}; restore both together, or start over in a new folder"
            )

    process_available(stream, store.folder, apply_batch)


class LoadSource(NamedTuple):
    """An input that is split into incremental loads by its ``time`` column.

    If that column is not the arrival time, a row can arrive after its load was committed.
    ``missed`` then filters the rows of committed loads to those the store has not processed.
    """

    rows: DataFrame
    time: str
    missed: Callable[[TableStore, DataFrame], DataFrame] | None = None

    def between(self, since: date | None, until: date | None) -> DataFrame:
        """Return the rows in ``[since, until)``. Null times belong to the open-ended load."""
        df, time_col = self.rows, col(self.time)
        if since is not None:
            df = df.filter(time_col.isNull() | (time_col >= since))
        return df if until is None else df.filter(time_col < until)


def apply_incremental_loads(
    sources: Sequence[LoadSource],
    cutoffs: Sequence[date],
    store: TableStore,
    update_fn: Callable[..., None],
) -> None:
    """Apply one load per cutoff, followed by an open-ended load of the remaining rows.

    ``sources`` are the inputs of ``update_fn``. Each cutoff advances the store's bookmark, so a
    later run resumes from the last committed cutoff. Every run reapplies the open-ended load,
    together with late rows that earlier runs missed, so ``update_fn`` must be idempotent:
    reprocessing a row must have no effect.
    """
    bookmark = initial_bookmark = (
        date.fromisoformat(store.bookmark) if store.bookmark else None
    )

    def read_load(source: LoadSource, cutoff: date | None) -> DataFrame:
        df = source.between(bookmark, cutoff)
        if cutoff is None and initial_bookmark and source.missed:
            return df.unionByName(
                source.missed(store, source.between(None, initial_bookmark))
            )
        return df

    pending_cutoffs = sorted(
        {cutoff for cutoff in cutoffs if bookmark is None or cutoff > bookmark}
    )
    for cutoff in [*pending_cutoffs, None]:
        inputs = [read_load(source, cutoff) for source in sources]
        bookmark = cutoff or bookmark
        store.apply(
            store.last_batch + 1, update_fn, *inputs, bookmark=str(bookmark or "")
        )
