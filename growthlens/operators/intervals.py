"""Operators for validity intervals, such as subscription terms.

Both dates are inclusive and a null end means open-ended. An entity may have any number of
overlapping intervals. Intervals without a start, or that end before they start, cover nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    lag,
    least,
    lit,
    stack,
    unix_date,
    when,
)

from growthlens.functions.numbers import total
from growthlens.functions.periods import (
    Bound,
    Grain,
    truncate_bound,
    truncate_to_period,
    periods_between,
    in_period_range,
)
from growthlens.operators.calendar import explode_periods
from growthlens.operators.quality import non_null
from growthlens.operators.runs import merge_runs

# Epoch day that represents an open end: greater than any valid date.
_OPEN_END_SENTINEL = 2**31


def filter_valid_intervals(
    intervals: DataFrame,
    first: Bound = None,
    last: Bound = None,
    grain: Grain = "month",
    *,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Keep intervals that cover at least one day of the periods from ``first`` through ``last``."""
    is_open = col(end).isNull()
    started = intervals.filter(in_period_range(start, None, last, grain))
    valid = started.filter(is_open | (col(end) >= col(start)))
    if first is not None:
        valid = valid.filter(is_open | (col(end) >= truncate_bound(first, grain)))
    return valid


def expand_intervals(
    intervals: DataFrame,
    first: Bound = None,
    last: Bound = None,
    grain: Grain = "month",
    *,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Explode each interval into one row per overlapping ``period`` from ``first`` through ``last``.

    ``last`` defaults to the latest start. ``age`` counts from the interval's own start, even if
    that is before ``first``.
    """
    valid = filter_valid_intervals(intervals, first, last, grain, start=start, end=end)
    if last is None:
        last = valid.agg(F.max(start)).scalar()
    start_period = truncate_to_period(start, grain)
    return explode_periods(
        valid,
        greatest(start_period, truncate_bound(first, grain)),
        least(truncate_to_period(end, grain), truncate_bound(last, grain)),
        grain,
    ).withColumn("age", periods_between(start_period, "period", grain))


def intervals_to_deltas(
    intervals: DataFrame,
    by: Sequence[str],
    start_period: Column,
    stop_period: Column,
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Convert each interval to a +1 delta at ``start_period`` and a -1 delta at ``stop_period``.

    Returns ``by``, ``period``, a ``sign`` of 1 or -1, and the ``amounts`` with that sign. Running
    sums over these two rows give the active totals, however many periods the interval spans.
    """
    endpoints = stack(lit(2), start_period, lit(1), stop_period, lit(-1)).alias(
        "period", "sign"
    )
    deltas = non_null(intervals.select(*by, endpoints, *amounts), "period")
    is_start = col("sign") > 0
    return deltas.withColumns(
        {name: when(is_start, col(name)).otherwise(-col(name)) for name in amounts}
    )


def compute_coverage_changes(
    intervals: DataFrame,
    entity: str,
    start_period: Column,
    stop_period: Column,
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per entity and ``period`` in which an interval starts or stops.

    ``starts`` and ``stops`` count those intervals. ``covered`` is true if any interval is active
    afterwards, and ``cover_change`` is 1 if coverage was gained, -1 if it was lost, and otherwise
    0. Each amount is returned as the sum over the active intervals, along with ``<amount>_change``.
    """
    net_changes = (
        intervals_to_deltas(
            non_null(intervals, entity), [entity], start_period, stop_period, amounts
        )
        .groupBy(entity, "period")
        .agg(
            count_if(col("sign") > 0).alias("starts"),
            count_if(col("sign") < 0).alias("stops"),
            *[total(name).alias(f"{name}_change") for name in amounts],
        )
    )
    entity_window = Window.partitionBy(entity).orderBy("period")
    net_starts = col("starts") - col("stops")
    running_totals = net_changes.withColumns(
        {
            "_held": F.sum(net_starts).over(entity_window),
            **{name: F.sum(f"{name}_change").over(entity_window) for name in amounts},
        }
    )
    is_covered = col("_held") > 0
    was_covered = col("_held") > net_starts
    return running_totals.withColumns(
        {
            "covered": is_covered,
            "cover_change": is_covered.cast("int") - was_covered.cast("int"),
        }
    ).drop("_held")


def compute_monthly_coverage(
    terms: DataFrame,
    entity: str,
    amounts: Sequence[str] = (),
    *,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Apply ``compute_coverage_changes`` to valid intervals, counting partial months as covered."""
    month_after_end = add_months(truncate_to_period(end, "month"), 1)
    return compute_coverage_changes(
        terms, entity, truncate_to_period(start, "month"), month_after_end, amounts
    )


def coverage_spells(
    intervals: DataFrame,
    *,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Merge an entity's overlapping and adjacent intervals into continuous spells.

    Returns ``spell_number``, ``spell_start``, ``spell_end``, the number of ``terms`` merged, and
    the uncovered ``gap_days`` since the previous spell.
    """
    last_day = coalesce(unix_date(end), lit(_OPEN_END_SENTINEL))
    terms_by_start = (
        non_null(filter_valid_intervals(intervals, start=start, end=end), entity)
        .groupBy(entity, unix_date(start).alias("first_day"))
        .agg(F.max(last_day).alias("last_day"), count("*").alias("terms"))
    )
    spells = merge_runs(
        terms_by_start, [entity], "first_day", "last_day", 1, ["terms"], "spell_number"
    )
    previous_end = lag("last_day").over(
        Window.partitionBy(entity).orderBy("spell_number")
    )
    nullable_end = when(col("last_day") < _OPEN_END_SENTINEL, col("last_day")).cast(
        "int"
    )
    return spells.select(
        entity,
        "spell_number",
        date_from_unix_date("first_day").alias("spell_start"),
        date_from_unix_date(nullable_end).alias("spell_end"),
        "terms",
        (col("first_day") - previous_end - 1).alias("gap_days"),
    )
