"""Truncate lineage by writing to shared storage, so results survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from growthlens.sources.files import Files
from growthlens.sources.outputs import (
    empty_table,
    new_run_folder,
    get_shared_folder,
    write_table,
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in the cluster's shared folder and read it back.

    Unlike an RDD checkpoint, the table gives downstream steps column pruning, filter pushdown and
    accurate size statistics for join planning.
    """
    return write_table(rows, new_run_folder(rows.sparkSession, "scratch"))


def _observe_metrics(
    rows: DataFrame, figures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in figures.items()]
    return rows.observe(observation, *metric_exprs), observation


def materialize_observing(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect small aggregate metrics in the same pass."""
    observed, observation = _observe_metrics(rows, figures)
    return materialize(observed), observation.get


class Scratch:
    """Context manager for intermediate tables that are deleted on exit.

    Results must not read these tables lazily: ``materialize`` them before leaving the block.
    """

    def __init__(self, spark: SparkSession):
        self._root = f"{get_shared_folder(spark)}/growthlens/scratch"
        self._files = Files(spark, self._root)
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._files.discard_own_folders(keep=set())

    def new_folder(self) -> str:
        """Return a new scratch path for the caller to write a table to."""
        return self._files.new_folder(self._root)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to a scratch table and read it back."""
        folder = self.new_folder()
        table = write_table(rows, folder)
        self._tables.append((table, folder))
        return table

    def store_observing(
        self, rows: DataFrame, **figures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Store the DataFrame and collect small aggregate metrics in the same pass."""
        observed, observation = _observe_metrics(rows, figures)
        return self.store(observed), observation.get

    def store_counting(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Store the DataFrame and return it with its row count."""
        table, metrics = self.store_observing(rows, count=count("*"))
        return table, metrics["count"]

    def split_off(
        self, rows: DataFrame, condition: Column, **figures: Column
    ) -> tuple[DataFrame, DataFrame, dict[str, Any]]:
        """Like ``store_observing``, but store matching and non-matching rows as separate tables.

        The matching table is kept after the ``with`` block exits, so results may read it. Each
        table is scanned independently and has its own size statistics for join planning.
        """
        folder = self.new_folder()
        observed, observation = _observe_metrics(rows, figures)
        flagged = observed.withColumn("meets", condition.eqNullSafe(True))
        flagged.write.partitionBy("meets").parquet(folder)
        written_partitions = self._files.names(folder)
        self._files.give_up(folder, but="meets=false")

        def read_partition(name: str) -> DataFrame:
            if name not in written_partitions:
                return empty_table(rows.sparkSession, rows.schema.toNullable().toDDL())
            return rows.sparkSession.read.schema(rows.schema).parquet(
                f"{folder}/{name}"
            )

        return (
            read_partition("meets=true"),
            read_partition("meets=false"),
            observation.get,
        )

    def keep_only(self, *tables: DataFrame) -> None:
        """Immediately delete all stored tables except ``tables``, e.g. after each loop iteration."""
        self._tables = [
            entry
            for entry in self._tables
            if any(entry[0] is table for table in tables)
        ]
        self._files.discard_own_folders(keep={folder for _, folder in self._tables})
