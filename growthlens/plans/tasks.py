"""Shuffle partition sizing based on row counts.

Adaptive query execution coalesces partitions by compressed size. That overloads tasks that sort
narrow rows several times, or that explode each input row into many.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# At a few hundred bytes per row in sorts and hash tables, this many rows take about 100 MB.
ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, keys: Sequence[str], estimated_rows: float) -> DataFrame:
    """Repartition by ``keys`` for a stage whose tasks hold about ``estimated_rows`` in total.

    If the stage needs at most one task per core, partitioning is left to Spark. Otherwise the
    partition count scales with the row count, capped at the larger of the session's shuffle
    partitions and the bypass merge threshold. Exceeding that threshold would make every map task
    buffer its shuffle output.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(estimated_rows / ROWS_PER_TASK)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return rows
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")),
    )
    return rows.repartition(min(num_tasks, max_partitions), *keys)
