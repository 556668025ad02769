"""Current stockouts per SKU, computed from out-of-order inventory readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from growthlens.functions.periods import periods_between
from growthlens.operators.quality import non_null
from growthlens.operators.runs import merge_runs
from growthlens.sources.store import Table, TableStore
from growthlens.streaming.upserts import merge, upsert

STOCKOUTS = Table(
    "stockouts", "sku string, start_date date, end_date date, days bigint", ("sku",)
)

# State per SKU: all runs of sold-out days, since a late reading may merge any of them with the
# current run, and the latest in-stock run, which shows whether the SKU has been restocked since.
_RUNS = Table(
    "runs",
    "sku string, sold_out boolean, start_date date, end_date date",
    ("sku", "sold_out", "start_date"),
)


def _merge_stock_runs(runs: DataFrame) -> DataFrame:
    latest_end_date = F.max("end_date").over(Window.partitionBy("sku"))
    relevant_runs_df = runs.withColumn("latest", latest_end_date).filter(
        "sold_out OR end_date = latest"
    )
    return merge_runs(
        relevant_runs_df, ["sku", "sold_out"], "start_date", "end_date", max_gap=1
    )


def update_stockouts(store: TableStore, readings: DataFrame, min_days: int = 2) -> None:
    """Upsert SKUs sold out for at least ``min_days`` as of their latest date; delete restocked ones.

    A day counts as sold out if any of its readings is 0.
    """
    daily_status_df = (
        non_null(readings, "sku", "inventory_date")
        .groupBy("sku", col("inventory_date").alias("start_date"))
        .agg(bool_or(col("inventory_qty").eqNullSafe(0)).alias("sold_out"))
        .withColumn("end_date", col("start_date"))
    )
    latest_runs_df = (
        merge(store, _RUNS, daily_status_df, _merge_stock_runs, by=["sku"])
        .after.groupBy("sku")
        .agg(
            F.max(when(col("sold_out"), col("start_date"))).alias("start_date"),
            F.max(when(col("sold_out"), col("end_date"))).alias("end_date"),
            F.max("end_date").alias("latest"),
        )
        .withColumn("days", periods_between("start_date", "end_date", "day") + 1)
    )
    is_stockout = col("end_date").eqNullSafe(col("latest")) & (col("days") >= min_days)
    upsert(store, STOCKOUTS, latest_runs_df, delete=~is_stockout)
