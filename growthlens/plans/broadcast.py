"""Apply a broadcast hint only when a table is known to be small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# With a few fixed-width columns, this many rows produce a hash table of 100 to 200 MB.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is within the row limit, else leave it as is.

    Adaptive query execution only switches to a broadcast join after it has started shuffling the
    other side, which is expensive when that side is wide. ``rows`` is a known upper bound on the
    row count. If omitted, ``df`` is counted, so it should already be materialized.
    """
    row_count = df.count() if rows is None else rows
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
