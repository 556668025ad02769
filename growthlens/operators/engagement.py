"""Active user counts and engagement frequency metrics. All counts are exact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    getbit,
    lag,
    last_day,
    lead,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    weekday,
    when,
)

from growthlens.functions.numbers import safe_divide
from growthlens.functions.periods import (
    truncate_bound,
    count_distinct_days_in_month,
    truncate_to_period,
    periods_between,
    in_period_range,
)
from growthlens.operators.calendar import build_calendar_spine, fill_series_gaps
from growthlens.operators.cohorts import aggregate_active_periods
from growthlens.operators.quality import non_null
from growthlens.operators.runs import find_consecutive_day_runs
from growthlens.operators.timeseries import trailing_mean
from growthlens.plans.windows import unpartitioned_window


def daily_active_users(
    events: DataFrame,
    window: int = 7,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Count distinct users for each ``event_date`` in the observed range, with a trailing mean.

    Days without events count as 0. The first days average over fewer than ``window`` values.
    """
    dau_col = "daily_active_users"
    user_days = aggregate_active_periods(
        events, "day", entity=entity, time=time
    ).withColumn(dau_col, lit(1))
    return fill_series_gaps(user_days, "day", totals=[dau_col]).select(
        col("period").alias("event_date"),
        dau_col,
        trailing_mean(dau_col, [], "period", window).alias(
            f"rolling_{window}d_avg_dau"
        ),
    )


def rolling_active_users(
    events: DataFrame,
    windows: Sequence[int] = (1, 7, 28),
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Count distinct users over the trailing N days for each ``event_date`` in the observed range.

    Each window produces a ``users_<N>d`` column. A user-day is valid only until that user's next
    active day, which prevents double counting. User-days are pre-aggregated by validity duration,
    so only the aggregated counts are exploded across the following dates.
    """
    max_window = max(windows)
    next_active_day = lead("period").over(Window.partitionBy(entity).orderBy("period"))
    duration_counts = (
        aggregate_active_periods(events, "day", entity=entity, time=time)
        .withColumn("days", least(datediff(next_active_day, "period"), lit(max_window)))
        .groupBy("period", "days")
        .agg(count("*").alias("users"))
        .withColumn("latest", F.max("period").over(unpartitioned_window()))
    )
    count_exprs = {
        f"users_{days}d": when(col("since") < days, col("users")) for days in windows
    }
    exploded_counts = (
        duration_counts.withColumn("since", explode(sequence(lit(0), col("days") - 1)))
        .withColumns({"period": date_add("period", "since"), **count_exprs})
        .filter(col("period") <= col("latest"))
    )
    return fill_series_gaps(
        exploded_counts, "day", totals=[*count_exprs]
    ).withColumnRenamed("period", "event_date")


def stickiness(
    events: DataFrame,
    first: date,
    last: date,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Compute the ratio of mean daily (``dau``) to mean weekly (``wau``) active users per ``month``.

    Each week is attributed entirely to the month of its Monday. Days and weeks without activity
    are excluded from the means, and a mean with no values is null.
    """
    in_week_range = in_period_range(
        time, truncate_bound(first, "month"), last_day(lit(last)), "week"
    )
    filtered_events = non_null(events, entity).filter(in_week_range)
    # One row per user and week, with a bitmask of active weekdays, yields both DAU and WAU.
    weekday_bit = call_function("shiftleft", lit(1), weekday(time))
    users_per_weekday = [F.sum(getbit("weekdays", lit(day))) for day in range(7)]
    daily_counts = (
        filtered_events.groupBy(entity, truncate_to_period(time, "week").alias("week"))
        .agg(bit_or(weekday_bit).alias("weekdays"))
        .groupBy("week")
        .agg(count("*").alias("weekly"), array(*users_per_weekday).alias("per_weekday"))
        .select("week", "weekly", posexplode("per_weekday").alias("weekday", "daily"))
    )
    monthly_means = daily_counts.groupBy(
        truncate_to_period(date_add("week", "weekday"), "month").alias("period")
    ).agg(
        avg(nullif("daily", lit(0))).alias("dau"),
        avg(when(col("weekday") == 0, col("weekly"))).alias("wau"),
    )
    return (
        build_calendar_spine(events.sparkSession, first, last, "month")
        .join(monthly_means, "period", "left")
        .withColumn("stickiness", safe_divide("dau", "wau"))
        .withColumnRenamed("period", "month")
    )


def activity_streaks(
    events: DataFrame, *, entity: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Compute each user's ``active_days``, consecutive-day ``streaks``, and longest streak and gap.

    If several streaks tie for longest, ``longest_streak_start`` is the start of the earliest.
    """
    user_window = Window.partitionBy(entity).orderBy("start_date")
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_longest = col("days") == col("longest")
    gap_days = periods_between("previous_end", "start_date", "day") - 1
    return (
        find_consecutive_day_runs(non_null(events, entity), [entity], time)
        .withColumns(
            {
                "previous_end": lag("end_date").over(user_window),
                "longest": F.max("days").over(unbounded_window),
            }
        )
        .groupBy(entity)
        .agg(
            F.sum("days").alias("active_days"),
            count("*").alias("streaks"),
            F.max("days").alias("longest_streak"),
            F.min(when(is_longest, col("start_date"))).alias("longest_streak_start"),
            F.max(gap_days).alias("longest_absence"),
        )
    )


def frequency_histogram(
    events: DataFrame, *, entity: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Count ``users`` by ``month`` and number of ``active_days``.

    ``share_at_least`` is the share of the month's users who were active on at least that many days.
    """
    month_window = Window.partitionBy("month")
    user_sum = F.sum("users")
    cumulative_users = user_sum.over(month_window.orderBy(desc("active_days")))
    return (
        non_null(events, entity, time)
        .groupBy(entity, truncate_to_period(time, "month").alias("month"))
        .agg(count_distinct_days_in_month(time).alias("active_days"))
        .groupBy("month", "active_days")
        .agg(count("*").alias("users"))
        .withColumn(
            "share_at_least", safe_divide(cumulative_users, user_sum.over(month_window))
        )
    )


def feature_adoption(
    events: DataFrame,
    feature: str,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Compute ``users``, ``first_time_users`` and ``adoption`` per ``month`` and feature.

    Adoption is the share of the month's active users who used the feature. ``feature`` should be a
    low-cardinality column.
    """
    user_window = Window.partitionBy(entity)
    is_first_in_month = (
        ~lag("period").over(user_window.orderBy("period")).eqNullSafe(col("period"))
    )
    first_use = F.min("period").over(Window.partitionBy(entity, feature))
    active_users = F.sum("counted_here").over(Window.partitionBy("month"))
    return (
        aggregate_active_periods(
            events, "month", entity=entity, time=time, by=[feature]
        )
        .withColumn("opens_month", is_first_in_month)
        .withColumn("first_use", first_use)
        .groupBy(col("period").alias("month"), feature)
        .agg(
            count("*").alias("users"),
            count_if(col("period") == col("first_use")).alias("first_time_users"),
            count_if("opens_month").alias("counted_here"),
        )
        .withColumn("adoption", safe_divide("users", active_users))
        .drop("counted_here")
    )
