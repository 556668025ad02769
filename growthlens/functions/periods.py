"""Calendar arithmetic. Periods are identified by their start date, and weeks start on Monday."""

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    date_add,
    datediff,
    dayofmonth,
    lit,
    month,
    trunc,
    year,
)

from growthlens.functions.numbers import as_column, integer_divide

Grain = Literal["day", "week", "month", "quarter", "year"]

# A reporting range bound: a date, an expression such as a scalar subquery, or None if unbounded.
Bound = date | Column | None

_GRAIN_LENGTHS = {
    "day": (1, "days"),
    "week": (7, "days"),
    "month": (1, "months"),
    "quarter": (3, "months"),
    "year": (12, "months"),
}


def _get_grain_length(grain: Grain) -> tuple[int, str]:
    if grain not in _GRAIN_LENGTHS:
        raise ValueError(
            f"grain must be one of {', '.join(_GRAIN_LENGTHS)}, not {grain!r}"
        )
    return _GRAIN_LENGTHS[grain]


def truncate_to_period(time_col: Column | str, grain: Grain) -> Column:
    """Truncate a date or timestamp to the start date of its period."""
    day = as_column(time_col).cast("date")
    return day if _get_grain_length(grain) == (1, "days") else trunc(day, grain)


def truncate_bound(bound: Bound, grain: Grain) -> Column:
    """Truncate a range bound to the start date of its period; return null if unbounded."""
    return truncate_to_period(lit(bound), grain)


def add_periods(period: Column | str, count: Column | int, grain: Grain) -> Column:
    """Shift a period forward by ``count`` periods."""
    size, unit = _get_grain_length(grain)
    offset = count * size if isinstance(count, int) else (count * size).cast("int")
    return date_add(period, offset) if unit == "days" else add_months(period, offset)


def in_period_range(
    time_col: Column | str, first: Bound, last: Bound, grain: Grain
) -> Column:
    """Build a filter for an inclusive range of periods that supports predicate pushdown."""
    predicate = as_column(time_col).isNotNull()
    if first is not None:
        predicate &= as_column(time_col) >= truncate_bound(first, grain)
    if last is not None:
        predicate &= as_column(time_col) < add_periods(
            truncate_bound(last, grain), 1, grain
        )
    return predicate


def periods_between(start: Column | str, end: Column | str, grain: Grain) -> Column:
    """Return the number of periods between two period start dates."""
    size, unit = _get_grain_length(grain)
    if unit == "days":
        diff = datediff(end, start)
    else:
        diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    return diff.cast("long") if size == 1 else integer_divide(diff, size)


def count_distinct_days_in_month(time_col: Column | str) -> Column:
    """Aggregate function: count distinct days with a bitmask. All rows must be from one month."""
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth(time_col))
    return bit_count(bit_or(day_bit)).cast("long")
