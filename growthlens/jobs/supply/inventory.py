"""Inventory levels per SKU. Readings with a null SKU or date are excluded."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthlens.jobs.report import format_report
from growthlens.operators import timeseries
from growthlens.operators.quality import non_null
from growthlens.operators.runs import find_consecutive_day_runs
from growthlens.sources.tables import read_table


def _load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_null(read_table(spark, data_dir, "inventory"), "sku")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each SKU, breaking same-day ties by lowest quantity."""
    readings = _load_inventory(spark, data_dir)
    return format_report(
        timeseries.latest(readings, ["sku"], "inventory_date", ["inventory_qty"])
    )


def latest_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading date, latest quantity and previous quantity for each SKU.

    Identical readings are deduplicated. Among readings on the same day, the lowest quantity is
    treated as the latest.
    """
    readings = _load_inventory(spark, data_dir)
    return format_report(
        timeseries.latest_with_previous(
            readings, ["sku"], "inventory_date", "inventory_qty"
        ),
        latest_time="latest_date",
        latest_value="latest_inventory",
        previous_value="previous_inventory",
    )


def latest_and_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous quantities for each SKU."""
    return latest_inventory_report(spark, data_dir).drop("latest_date")


def stockout_islands(
    spark: SparkSession, data_dir: str, *, min_days: int = 2
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive stockout days per SKU (gaps and islands).

    A day is a stockout if any of its readings is exactly 0. A day without a reading ends the run.
    """
    is_out_of_stock = col("inventory_qty") == 0
    return find_consecutive_day_runs(
        _load_inventory(spark, data_dir),
        ["sku"],
        "inventory_date",
        is_out_of_stock,
        min_days,
    )


def rolling_average(
    spark: SparkSession, data_dir: str, *, frame: Literal["days", "rows"] = "days"
) -> DataFrame:
    """Compute average inventory over the trailing seven calendar days, per SKU and day.

    All readings in the window are included. Missing days are neither added as rows nor treated as
    0. With ``frame="rows"``, the window covers the last seven days that have readings.
    """
    readings = _load_inventory(spark, data_dir)
    rolling_means = timeseries.rolling_mean(
        readings, ["sku"], "inventory_date", "inventory_qty", 7, frame
    )
    return format_report(
        rolling_means, day="inventory_date", rolling_mean="rolling_7d_avg"
    )


def inventory_cover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumption, replenishment, days of cover and lost demand for each SKU."""
    readings = _load_inventory(spark, data_dir)
    return format_report(
        timeseries.stock_cover(readings, ["sku"], "inventory_date", "inventory_qty")
    )
