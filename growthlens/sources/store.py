"""Merge-on-read Parquet tables with atomic, exactly-once batch commits across tables.

A table consists of a few layers. Each batch adds a layer with its changed rows and a tombstone
(``marker``) for each replaced row; readers filter out the tombstoned rows. Layers are compacted
once the newer ones reach a set fraction of the older ones' size, so a row is rewritten only a
logarithmic number of times.

A batch writes only to new folders, then publishes one small commit file that lists the layers of
every table. A failed batch is invisible to readers, and an already committed batch is skipped.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, pmod
from pyspark.sql.types import StructType

from growthlens.sources.files import Files
from growthlens.sources.outputs import empty_table, write_table

# Compact a layer with the newer ones once they reach this fraction of its size, provided that at
# least this many layers would be merged.
_COMPACTION_RATIO = 0.25
_COMPACTION_LAYER_THRESHOLD = 3


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme, where ``number`` is a low-cardinality SQL partition expression.

    A batch reads only the partitions it touches, so rows that change together should share a
    partition. ``lanes`` is the number of hash buckets per partition, which limits how many tasks
    write to a partition of moderate size.
    """

    number: str
    lanes: int = 64

    def gather(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Rebalance by partition and bucket. Spark coalesces small buckets and splits large ones."""
        if self == UNPARTITIONED:
            return df.hint("rebalance", *key)
        shuffle_cols = {
            "_part": expr(self.number),
            "_lane": pmod(F.hash(*key), lit(self.lanes)),
        }
        return (
            df.withColumns(shuffle_cols)
            .hint("rebalance", *shuffle_cols)
            .drop(*shuffle_cols)
        )


UNPARTITIONED = Partitioning("0")


def partition_by_month(column: str) -> Partitioning:
    """Partition by the month of a date or timestamp."""
    return Partitioning(f"year({column}) * 100 + month({column})", lanes=1)


def partition_by_id_block(
    column: str, block_size: int = 2**27, partitions: int = 1024
) -> Partitioning:
    """Partition by id block, so recent ids are colocated and the partition count is bounded."""
    return Partitioning(f"pmod({column} div {block_size}, {partitions})")


@dataclass(frozen=True)
class Table:
    """A table definition with one row per ``key``. Key columns are never null."""

    name: str
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning = UNPARTITIONED

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        fields = StructType.fromDDL(self.schema).fields
        return df.select(*[col(field.name).cast(field.dataType) for field in fields])


class StagedBatch(NamedTuple):
    """Rows staged for one batch, with their affected partitions and a key range predicate."""

    rows: DataFrame
    partitions: Collection[int]
    in_range: Column


class _Layer(NamedTuple):
    folder: str
    size: int
    with_rows: list[int]
    with_markers: list[int]


class TableStore:
    """Stores one job's tables in a folder. Supports a single writer and any number of readers.

    Folders written by this instance are deleted once they have been unreferenced for a full batch.
    Orphaned folders from earlier runs are never deleted; ``unused_folders`` lists them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = Files(spark, folder)
        self._restore()

    def apply(
        self,
        batch_id: int,
        update_fn: Callable[..., None],
        *inputs: DataFrame,
        bookmark: str = "",
    ) -> None:
        """Run ``update_fn(store, *inputs)`` and commit its writes. Skip already committed batches.

        ``bookmark`` is saved in the same commit, for callers that track their own progress.
        """
        if batch_id <= self.last_batch:
            return
        previous_folders = self._in_use()
        try:
            update_fn(self, *inputs)
            commit = {"bookmark": bookmark, "layers": self._layers}
            self._files.publish_text(self._commit_file(batch_id), json.dumps(commit))
        except BaseException:
            self._restore()
            raise
        self.last_batch, self.bookmark = batch_id, bookmark
        self._files.discard_own_folders(keep=previous_folders | self._in_use())

    def holds(self, table: Table) -> bool:
        """Return whether any data has been written to the table."""
        return bool(self._layers.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return _apply_tombstones(table, *self._scan(table))

    def look_up(
        self, table: Table, batch: StagedBatch, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored rows that match a staged row on the key, or on the key prefix ``by``.

        Files are sorted by key, so only the batch's key range is read. For small batches, Spark
        broadcasts the batch keys and the stored rows are never shuffled.
        """
        join_keys = list(by or table.key)
        scans = self._scan(table, partitions=batch.partitions)
        keys_df = batch.rows.select(join_keys)
        return _apply_tombstones(
            table,
            *(s.filter(batch.in_range).join(keys_df, join_keys, "semi") for s in scans),
        )

    def stage(
        self, df: DataFrame, table: Table, partition_expr: str | None = None
    ) -> StagedBatch:
        """Stage rows for a table. The SQL ``partition_expr`` overrides its partition expression."""
        observation = Observation()
        leading_key = table.key[0]
        observed_df = df.observe(
            observation,
            collect_set(expr(partition_expr or table.partitioning.number)).alias(
                "partitions"
            ),
            F.min(leading_key).cast("string").alias("low"),
            F.max(leading_key).cast("string").alias("high"),
        )
        staged_df = write_table(
            observed_df, self._files.new_folder(f"{self.folder}/staging")
        )
        bounds = (
            lit(observation.get[bound]).cast(df.schema[leading_key].dataType)
            for bound in ("low", "high")
        )
        return StagedBatch(
            staged_df, observation.get["partitions"], col(leading_key).between(*bounds)
        )

    def write(
        self, table: Table, df: DataFrame, replaced: DataFrame | None = None
    ) -> DataFrame:
        """Delete the ``replaced`` rows, insert ``df``, and return the inserted rows as stored."""
        layers = self._layers.setdefault(table.name, [])
        layer = self._write_layer(table, df, replaced, len(layers))
        if layer.size:
            layers.append(layer)
            self._merge_layers(table)
        return self._files_of(table, [layer], markers=False).drop("_layer")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which are safe to delete while no writer is running."""
        active_folders = self._in_use()
        table_names = [
            name for name in self._files.names(self.folder) if not name.startswith("_")
        ]
        folders = [
            f"{self.folder}/{table_name}/{name}"
            for table_name in table_names
            for name in self._files.names(f"{self.folder}/{table_name}")
        ]
        return [folder for folder in folders if folder not in active_folders]

    def _write_layer(
        self, table: Table, df: DataFrame, markers: DataFrame | None, level: int
    ) -> _Layer:
        layer_df = table.conform(df).withColumn("marker", lit(False))
        if markers is not None:
            layer_df = layer_df.union(
                table.conform(markers).withColumn("marker", lit(True))
            )
        folder = self._files.new_folder(f"{self.folder}/{table.name}")
        observation = Observation()
        (
            table.partitioning.gather(layer_df, table.key)
            .withColumns(
                {"part": expr(table.partitioning.number), "_layer": lit(level)}
            )
            .observe(observation, count("*").alias("size"))
            .sortWithinPartitions("marker", "part", *table.key)
            .write.partitionBy("marker", "part")
            .parquet(folder)
        )
        data_partitions, tombstone_partitions = (
            [
                int(name.removeprefix("part="))
                for name in self._files.names(f"{folder}/{subfolder}")
            ]
            for subfolder in ("marker=false", "marker=true")
        )
        row_count = (
            observation.get["size"] if data_partitions or tombstone_partitions else 0
        )
        return _Layer(
            folder.removeprefix(f"{self.folder}/"),
            row_count,
            data_partitions,
            tombstone_partitions,
        )

    def _merge_layers(self, table: Table) -> None:
        layers = self._layers[table.name]
        level = len(layers) - 1
        newer_size = layers[-1].size
        while level and newer_size >= _COMPACTION_RATIO * layers[level - 1].size:
            level -= 1
            newer_size += layers[level].size
        # Full compaction runs in the batch whose changes reach the ratio against the base layer.
        if (
            sum(layer.size for layer in layers[1:])
            >= _COMPACTION_RATIO * layers[0].size
        ):
            level = 0
        if len(layers) - level >= _COMPACTION_LAYER_THRESHOLD:
            data_df, tombstones_df = self._scan(table, level)
            live_df = _apply_tombstones(table, data_df, tombstones_df)
            layers[level:] = [
                self._write_layer(
                    table, live_df, tombstones_df if level else None, level
                )
            ]

    def _scan(
        self, table: Table, level: int = 0, partitions: Collection[int] | None = None
    ) -> list[DataFrame]:
        """Return the data rows and the tombstones of the layers at or above ``level``."""
        layers = self._layers.get(table.name, [])[level:]
        return [
            self._files_of(table, layers, markers, partitions)
            for markers in (False, True)
        ]

    def _files_of(
        self,
        table: Table,
        layers: Sequence[_Layer],
        markers: bool,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [
            f"{self.folder}/{layer.folder}/marker={str(markers).lower()}/part={partition}"
            for layer in layers
            for partition in (layer.with_markers if markers else layer.with_rows)
            if partitions is None or partition in partitions
        ]
        schema = f"{table.schema}, _layer int"
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit_file(self, batch_id: int) -> str:
        return f"{self.folder}/_commits/{batch_id:012d}.json"

    def _restore(self) -> None:
        """Restore the state from the latest commit."""
        file_names = self._files.names(f"{self.folder}/_commits")
        batch_ids = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self.last_batch = max(batch_ids, default=-1)
        commit = {"bookmark": "", "layers": {}}
        if batch_ids:
            commit = json.loads(
                self._files.read_text(self._commit_file(self.last_batch))
            )
        self.bookmark: str = commit["bookmark"]
        self._layers = {
            name: [_Layer(*layer) for layer in layers]
            for name, layers in commit["layers"].items()
        }

    def _in_use(self) -> set[str]:
        table_layers = self._layers.values()
        return {
            f"{self.folder}/{layer.folder}"
            for layers in table_layers
            for layer in layers
        }


def _apply_tombstones(table: Table, df: DataFrame, markers: DataFrame) -> DataFrame:
    """Drop rows whose key has a tombstone in a newer layer."""
    tombstones_df = markers.select(
        *[col(name).alias(f"_of{name}") for name in (*table.key, "_layer")]
    )
    key_conditions = [col(name) == col(f"_of{name}") for name in table.key]
    is_older = col("_layer") < col("_of_layer")
    return df.join(tombstones_df, [*key_conditions, is_older], "anti").drop("_layer")
