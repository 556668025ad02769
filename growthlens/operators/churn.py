"""Customer acquisition and churn metrics computed from subscription intervals.

The churn definitions differ intentionally. A customer whose only interval ends on 15 March churns
in March under ``interval_movement`` and ``boundary_churn``, and in April under ``interval_churn``.
If they renew the next day, only ``interval_movement`` still counts them as churned.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    greatest,
    last_day,
    lead,
    least,
    product,
    sequence,
    when,
)

from growthlens.functions.numbers import safe_divide
from growthlens.functions.periods import (
    Bound,
    truncate_bound,
    truncate_to_period,
    periods_between,
)
from growthlens.operators.calendar import fill_series_gaps
from growthlens.operators.intervals import (
    compute_coverage_changes,
    compute_monthly_coverage,
    filter_valid_intervals,
)
from growthlens.operators.quality import non_null


def interval_movement(
    intervals: DataFrame,
    first: Bound = None,
    last: Bound = None,
    *,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Count distinct entities with an interval that overlaps, starts in or ends in each ``month``.

    The counts are ``active``, ``new`` and ``churned``; ``net_change`` is new minus churned.
    Intervals are evaluated independently, so an entity can be in all three counts in one month.
    """
    valid_intervals = filter_valid_intervals(
        intervals, first, last, start=start, end=end
    )
    changes = compute_coverage_changes(
        valid_intervals,
        entity,
        truncate_to_period(start, "month"),
        truncate_to_period(end, "month"),
    )
    deltas = changes.select(
        "period",
        (col("starts") > 0).cast("int").alias("new"),
        (col("stops") > 0).cast("int").alias("churned"),
        (~col("covered")).cast("int").alias("leaving"),
        col("cover_change").alias("staying"),
    )
    monthly_counts = fill_series_gaps(
        deltas,
        "month",
        totals=["new", "churned", "leaving"],
        balances=["staying"],
        first=first,
        last=last,
    )
    return monthly_counts.select(
        col("period").alias("month"),
        (col("staying") + col("leaving")).alias("active"),
        "new",
        "churned",
        (col("new") - col("churned")).alias("net_change"),
    )


def calendar_movement(
    intervals: DataFrame,
    calendar: DataFrame,
    *,
    day: str,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Compute ``interval_movement`` for the months in a calendar table, which may have gaps."""
    months = (
        non_null(calendar, day)
        .select(truncate_to_period(day, "month").alias("month"))
        .distinct()
    )
    last_date = calendar.agg(F.max(day)).scalar()
    movement = interval_movement(
        intervals, last=last_date, entity=entity, start=start, end=end
    )
    return months.join(movement, "month", "left").fillna(0)


def interval_churn(
    intervals: DataFrame,
    first: Bound = None,
    last: Bound = None,
    *,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Compute monthly churn as customers active in the previous month and on no day of this one.

    ``churn_rate`` is ``churned_customers`` divided by the previous month's ``active_customers``.
    By default the output runs from the earliest start through the last coverage change.
    """
    valid_intervals = filter_valid_intervals(intervals, last=last, start=start, end=end)
    coverage_change = col("cover_change")
    deltas = compute_monthly_coverage(
        valid_intervals, entity, start=start, end=end
    ).select(
        "period",
        coverage_change.alias("active_customers"),
        coverage_change.alias("growth"),
        (coverage_change < 0).cast("int").alias("churned_customers"),
    )
    monthly_counts = fill_series_gaps(
        deltas,
        "month",
        totals=["growth", "churned_customers"],
        balances=["active_customers"],
        first=first,
        last=last,
    )
    return monthly_counts.select(
        col("period").alias("month"),
        "active_customers",
        "churned_customers",
        safe_divide("churned_customers", col("active_customers") - col("growth")).alias(
            "churn_rate"
        ),
    )


def _next_month_boundary(day: Column) -> Column:
    """Return the earliest first or last day of a month that is on or after ``day``."""
    return when(dayofmonth(day) == 1, day).otherwise(last_day(day))


def boundary_churn(
    intervals: DataFrame,
    first: Bound = None,
    last: Bound = None,
    *,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Compute monthly churn as customers active on the first day of the month but not the last.

    Returns ``month``, ``active_users``, ``churned_users`` and ``churn_rate``. By default the
    output runs from the earliest start through the latest start or end.
    """
    valid_intervals = non_null(
        filter_valid_intervals(intervals, first, last, start=start, end=end), entity
    )
    if last is None:
        last = valid_intervals.agg(F.max(greatest(start, end))).scalar()
    changes = compute_coverage_changes(
        valid_intervals,
        entity,
        _next_month_boundary(col(start)),
        _next_month_boundary(date_add(end, 1)),
    )
    intra_month_change = when(dayofmonth("period") > 1, col("cover_change"))
    deltas = changes.select(
        "period",
        col("cover_change").alias("on_last_day"),
        intra_month_change.alias("growth"),
        (intra_month_change < 0).cast("int").alias("churned_users"),
    )
    monthly_counts = fill_series_gaps(
        deltas,
        "month",
        totals=["growth", "churned_users"],
        balances=["on_last_day"],
        first=first,
        last=last,
    )
    active_on_first_day = col("on_last_day") - col("growth")
    return monthly_counts.select(
        col("period").alias("month"),
        active_on_first_day.alias("active_users"),
        "churned_users",
        safe_divide("churned_users", active_on_first_day).alias("churn_rate"),
    )


def consecutive_retention(
    intervals: DataFrame,
    periods: int = 3,
    *,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Count customers per signup month who stay active in each of the next 1 to N months.

    The signup month is the start month of the customer's first interval. Different intervals may
    cover different months, but a single uncovered month ends the streak permanently.
    """
    valid_intervals = filter_valid_intervals(intervals, start=start, end=end)
    streaks = (
        compute_monthly_coverage(valid_intervals, entity, start=start, end=end)
        .groupBy(entity)
        .agg(
            F.min("period").alias("signup_month"),
            F.min(when(~col("covered"), col("period"))).alias("first_uncovered"),
        )
    )
    months_to_churn = periods_between("signup_month", "first_uncovered", "month")
    return streaks.groupBy("signup_month").agg(
        count("*").alias("total_customers"),
        *[
            count_if(months_to_churn.isNull() | (months_to_churn > age)).alias(
                f"retained_month_{age}"
            )
            for age in range(1, periods + 1)
        ],
    )


def survival_curve(
    intervals: DataFrame,
    cutoff: date,
    by: Sequence[str] = (),
    *,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of intervals surviving each ``age`` in months.

    Intervals still open at the cutoff are right-censored: they count as ``at_risk`` up to their
    age at the cutoff, and never as ``ended``.
    """
    last_month = least(
        truncate_to_period(end, "month"), truncate_bound(cutoff, "month")
    )
    duration = periods_between(truncate_to_period(start, "month"), last_month, "month")
    duration_counts = (
        filter_valid_intervals(
            intervals, last=cutoff, grain="day", start=start, end=end
        )
        .groupBy(*by, duration.alias("length"))
        .agg(count("*").alias("terms"), count_if(col(end) <= cutoff).alias("ended"))
    )
    group_window = Window.partitionBy(*by)
    duration_desc_window = group_window.orderBy(desc("length"))
    life_table = (
        duration_counts.withColumn("at_risk", F.sum("terms").over(duration_desc_window))
        .withColumn("shorter", lead("length", default=-1).over(duration_desc_window))
        .withColumn("age", explode(sequence(col("shorter") + 1, "length")))
        .withColumn(
            "ended", when(col("age") == col("length"), col("ended")).otherwise(0)
        )
    )
    survival = product(1 - safe_divide("ended", "at_risk")).over(
        group_window.orderBy("age")
    )
    return life_table.select(*by, "age", "at_risk", "ended", survival.alias("survival"))


def trial_conversion(
    intervals: DataFrame,
    is_trial: Column,
    is_paid: Column,
    days: int | None = None,
    *,
    entity: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Compute trial-to-paid conversion per ``trial_month``, using each customer's first trial.

    Returns ``trials``, ``converted``, ``conversion_rate`` and ``avg_days_to_convert``. Customers
    who paid before their first trial are excluded. ``days`` sets the conversion window, which is
    unlimited by default.
    """
    first_start_dates = (
        non_null(filter_valid_intervals(intervals, start=start, end=end), entity)
        .groupBy(entity)
        .agg(
            F.min(when(is_trial, col(start))).alias("tried"),
            F.min(when(is_paid, col(start))).alias("paid"),
        )
    )
    days_to_paid = datediff("paid", "tried")
    days_to_convert = (
        days_to_paid if days is None else when(days_to_paid <= days, days_to_paid)
    )
    return (
        non_null(first_start_dates, "tried")
        .filter(days_to_paid.isNull() | (days_to_paid >= 0))
        .groupBy(truncate_to_period("tried", "month").alias("trial_month"))
        .agg(
            count("*").alias("trials"),
            count(days_to_convert).alias("converted"),
            safe_divide(count(days_to_convert), count("*")).alias("conversion_rate"),
            avg(days_to_convert).alias("avg_days_to_convert"),
        )
    )
