"""Row-level inserts, upserts and merges for a ``TableStore``. Only changed rows are written."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from growthlens.functions.numbers import total
from growthlens.sources.store import Table, TableStore


@dataclass(frozen=True)
class ChangeSet:
    """The before and after images of the table rows affected by a batch."""

    before: DataFrame
    after: DataFrame

    def net(
        self, aggregate_fn: Callable[[DataFrame], DataFrame], key: Sequence[str]
    ) -> DataFrame:
        """Return the per-key change in each metric of an additive aggregate, skipping no-ops."""
        old_totals = aggregate_fn(self.before)
        metric_cols = [name for name in old_totals.columns if name not in key]
        retractions = old_totals.withColumns({name: -col(name) for name in metric_cols})
        deltas = _sum_by(aggregate_fn(self.after).unionByName(retractions), key)
        return deltas.filter(" OR ".join(f"{name} != 0" for name in metric_cols))


def _sum_by(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    sum_exprs = [total(name).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*sum_exprs)


def insert_new(store: TableStore, table: Table, rows: DataFrame) -> DataFrame:
    """Insert and return the rows whose key is not stored yet. Expects one row per key."""
    if store.holds(table):
        batch = store.stage(rows, table)
        rows = batch.rows.join(
            store.look_up(table, batch), list(table.key), "left_anti"
        )
    return store.write(table, rows)


def replace_rows(
    store: TableStore,
    table: Table,
    before: DataFrame,
    after: DataFrame,
    whole: bool = False,
) -> ChangeSet:
    """Replace the stored rows ``before`` with ``after``, writing only those that differ.

    Returns the changed rows. If ``whole`` is true, unchanged rows are included on both sides.
    """
    signed_rows = before.withColumn("_side", lit(-1)).union(
        table.conform(after).withColumn("_side", lit(1))
    )
    side = col("_side")
    diff = signed_rows.groupBy(*before.columns).agg(F.sum(side).alias("_side"))
    diff = store.stage(diff if whole else diff.filter(side != 0), table).rows
    store.write(table, diff.filter(side > 0), replaced=diff.filter(side < 0))
    return ChangeSet(
        *(diff.filter(condition).drop("_side") for condition in (side <= 0, side >= 0))
    )


def upsert(
    store: TableStore, table: Table, rows: DataFrame, delete: Column | None = None
) -> None:
    """Insert each row, replacing any stored row with the same key.

    A row for which ``delete`` is true deletes the stored row and is not inserted.
    """
    is_retained = lit(True) if delete is None else ~delete.eqNullSafe(True)
    if store.holds(table):
        batch = store.stage(rows, table)
        replace_rows(
            store, table, store.look_up(table, batch), batch.rows.filter(is_retained)
        )
    else:
        store.write(table, rows.filter(is_retained))


def merge(
    store: TableStore,
    table: Table,
    rows: DataFrame,
    combine_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
) -> ChangeSet:
    """For each key in ``rows``, merge the stored and new rows with ``combine_fn`` and store them.

    ``by`` names a prefix of the key columns, to combine whole groups of rows. The returned change
    set then holds all rows of the affected groups; otherwise it holds only the changed rows.
    """
    if not store.holds(table):
        return ChangeSet(
            before=store.read(table), after=store.write(table, combine_fn(rows))
        )
    batch = store.stage(rows, table)
    # Stage the keys so both join inputs are plain scans, which lets AQE split skewed partitions.
    lookup_keys = store.stage(batch.rows.select(*by).distinct(), table) if by else batch
    before = store.look_up(table, lookup_keys, by)
    after = combine_fn(before.unionByName(batch.rows, allowMissingColumns=True))
    return replace_rows(store, table, before, after, whole=bool(by))


def accumulate(store: TableStore, table: Table, deltas: DataFrame) -> None:
    """Add ``deltas`` to the metrics stored under the same key."""
    merge(
        store, table, _sum_by(deltas, table.key), lambda rows: _sum_by(rows, table.key)
    )
