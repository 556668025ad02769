"""Daily active user forecasting based on a linear trend and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, weekday, when

from growthlens.functions.numbers import safe_divide
from growthlens.operators.calendar import build_calendar_spine, fill_series_gaps
from growthlens.operators.cohorts import aggregate_active_periods
from growthlens.plans.windows import unpartitioned_window

# Half-life of the exponential decay applied to each day's weight in the fit.
_HALF_LIFE_DAYS = 42

# Added to the variance of the day offsets to shrink the slope toward zero when there is less than
# about a month of history.
_TREND_DAMPING = 100.0


def forecast_active_users(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``actual_users`` and ``forecast_users`` per ``event_date`` in the inclusive range.

    The forecast is a linear trend multiplied by a day-of-week factor. Both are fitted on the days
    before ``start_date``, with recent days weighted more heavily. Days with no events are treated
    as missing data and excluded from the fit. All windows operate on one row per day.
    """
    day = col("period")
    actual_users = col("actual_users")
    user_days = aggregate_active_periods(
        events, "day", entity="user_id", time="event_time"
    )
    activity = user_days.select(day, lit(1).alias("actual_users")).unionByName(
        build_calendar_spine(events.sparkSession, start_date, end_date, "day"),
        allowMissingColumns=True,
    )
    daily_counts = fill_series_gaps(
        activity, "day", totals=["actual_users"], last=end_date
    )

    day_offset = datediff(day, lit(start_date)).cast("double")
    weight = when(
        (day_offset < 0) & (actual_users > 0), F.pow(2, day_offset / _HALF_LIFE_DAYS)
    )
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    global_window = (
        unpartitioned_window().orderBy("period").rowsBetween(*unbounded_frame)
    )
    weekday_window = (
        Window.partitionBy(weekday(day)).orderBy("period").rowsBetween(*unbounded_frame)
    )

    def weighted_mean(value: Column, window: WindowSpec = global_window) -> Column:
        return safe_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    seasonality = coalesce(
        safe_divide(
            weighted_mean(actual_users, weekday_window), weighted_mean(actual_users)
        ),
        lit(1.0),
    )
    level = safe_divide(actual_users, "rhythm")
    centred_offset = col("centred")
    slope = weighted_mean(centred_offset * level) / (
        weighted_mean(centred_offset * centred_offset) + _TREND_DAMPING
    )
    forecast = greatest(
        (weighted_mean(level) + slope * centred_offset) * col("rhythm"), lit(0.0)
    )
    return (
        daily_counts.withColumns(
            {"rhythm": seasonality, "centred": day_offset - weighted_mean(day_offset)}
        )
        .withColumn("forecast_users", forecast)
        .filter(day >= start_date)
        .select(day.alias("event_date"), actual_users, "forecast_users")
    )
