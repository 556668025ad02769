"""Scalable row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from growthlens.plans.lineage import materialize


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A ``row_number`` window would sort a whole group in one task. Instead, range partitioning splits
    large groups, each task numbers its own rows, and the window runs only over per-partition
    counts. The numbered rows are materialized before counting, so the counts and the rows always
    reflect the same partition boundaries. ``order_by`` should end in a unique column, because tied
    rows can't be split across partitions.
    """
    numbered_df = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    range_key = struct(*group_by, "_range")
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("_size").over(group_window.orderBy("_range")) - col("_size")
    # Materialize so Spark knows the size and can broadcast the offsets instead of shuffling rows.
    offsets_df = materialize(
        numbered_df.groupBy(*group_by, "_range")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first_row"))
        .select(
            range_key.alias("_piece"),
            (preceding_rows - col("_first_row")).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    return (
        numbered_df.withColumn("_piece", range_key)
        .join(offsets_df, "_piece")
        .select(
            *df.columns, (col("_row") + col("_shift")).alias("position"), "group_size"
        )
    )
