"""Unpartitioned window specification for small aggregates."""

from pyspark.sql import Window, WindowSpec


def unpartitioned_window() -> WindowSpec:
    """Return a window over all rows of a summary, such as one row per day, month or tier.

    Spark evaluates it in a single task, so use it only for aggregates whose size is bounded by the
    calendar or by a constant. For anything that grows with the data, see ``with_position``.
    """
    return Window.partitionBy()
