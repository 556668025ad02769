"""Elapsed time between timestamps, with microsecond precision.

These helpers subtract timestamps directly. ``timestamp_diff`` and the ``unix_*`` functions would
first interpret a TIMESTAMP_NTZ value in the session time zone, where some local times don't exist
(DST gaps).
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, window

from growthlens.functions.numbers import as_column

MICROS_PER_MINUTE = 60_000_000


def to_interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval that can be added to timestamps."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end`` as a long."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def time_bucket(time_col: Column | str, width: timedelta) -> Column:
    """Return the start of a timestamp's tumbling window. Rows with a null timestamp are dropped.

    Timestamps in the same bucket are less than ``width`` apart. Grouping by key and bucket spreads
    a hot key across partitions, and the output rows per key are bounded by the time range rather
    than the input size.
    """
    if width <= timedelta(0):
        raise ValueError(f"a time slot must have a positive length, not {width}")
    return window(time_col, f"{width // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
