"""Streaming job that incrementally updates stockout alerts."""

from pyspark.sql import DataFrame, SparkSession

from growthlens.sources.outputs import new_run_folder
from growthlens.sources.store import TableStore
from growthlens.sources.tables import FILES_PER_BATCH, stream_table
from growthlens.streaming.inventory import STOCKOUTS, update_stockouts
from growthlens.streaming.runner import process_available_into_store


def stream_stockout_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of SKUs with an ongoing stockout of at least two days.

    Rerunning with the same ``out_dir`` resumes from where the previous run stopped or failed.
    """
    store = TableStore(spark, out_dir or new_run_folder(spark, "stream_stockout_watch"))
    readings = stream_table(spark, data_dir, "inventory", files_per_batch)
    process_available_into_store(readings, store, update_stockouts)
    return store.read(STOCKOUTS)
