"""Helpers for formatting and writing job output."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, IntegerType

from growthlens.sources.outputs import write_table

_log = logging.getLogger(__name__)

_REPORT_TYPES = {DecimalType: "double", IntegerType: "bigint"}


def format_report(df: DataFrame, **renames: str) -> DataFrame:
    """Cast numeric columns to dashboard-compatible types and rename columns given as ``old="new"``.

    Monetary values are cast to double only here, after all arithmetic on them is complete.
    """
    casts = {
        field.name: col(field.name).cast(_REPORT_TYPES[type(field.dataType)])
        for field in df.schema
        if type(field.dataType) in _REPORT_TYPES
    }
    return df.withColumns(casts).withColumnsRenamed(renames)


def write_model_metrics(metrics_df: DataFrame, output_path: str) -> None:
    """Write a model's single row of holdout metrics to the ``quality`` table and log it."""
    metrics = write_table(metrics_df, f"{output_path}/quality").first().asDict()
    _log.info("held-out quality %s, stored in %s", metrics, output_path)
