"""Activity-based retention, churn and lifecycle metrics."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lag,
    lead,
    log,
    percentile,
    regr_intercept,
    regr_slope,
    row_number,
)

from growthlens.functions.numbers import safe_divide
from growthlens.functions.periods import (
    Bound,
    Grain,
    add_periods,
    truncate_bound,
    truncate_to_period,
    periods_between,
    in_period_range,
)
from growthlens.operators.cohorts import (
    aggregate_active_periods,
    assign_cohorts,
    aggregate_cohorts,
)
from growthlens.operators.quality import non_null
from growthlens.plans.windows import unpartitioned_window


def cohort_retention(
    activity: DataFrame,
    grain: Grain = "month",
    *,
    entity: str = "user_id",
    time: str = "event_time",
    cohorts: tuple[date, date] | None = None,
    dense: bool = False,
    horizon: Bound = None,
) -> DataFrame:
    """Compute the share of each cohort that is active at each age, regardless of gaps in between.

    Returns ``cohort``, ``age``, ``cohort_size``, ``retained`` and ``retention_rate``. ``cohorts``
    limits the report to an inclusive range; ``dense`` and ``horizon`` are as in
    ``aggregate_cohorts``.
    """
    first, last = cohorts or (None, None)
    # Activity after the horizon changes no cohort, so filter it out. For activity before the range,
    # only its existence matters, so clamp it to a single period.
    period_before_range = add_periods(truncate_bound(first, grain), -1, grain)
    clamped_activity = activity.filter(
        in_period_range(time, None, horizon, grain)
    ).withColumn(time, greatest(truncate_to_period(time, "day"), period_before_range))
    cohort_activity = assign_cohorts(clamped_activity, grain, entity=entity, time=time)
    if cohorts:
        cohort_activity = cohort_activity.filter(
            in_period_range("cohort", first, last, grain)
        )
    cohort_stats = aggregate_cohorts(
        cohort_activity, grain, dense=dense, horizon=horizon
    )
    return cohort_stats.withColumn(
        "retention_rate", safe_divide("retained", "cohort_size")
    )


def retention_wide(
    activity: DataFrame,
    grain: Grain = "week",
    periods: int = 3,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Return one row per cohort, with the count and share active in each of the next ``periods``.

    Periods are independent: a user may be inactive in the first and still count in the second.
    """
    age_conditions = {
        f"retained_{grain}_{age}": col("age") == age for age in range(1, periods + 1)
    }
    return (
        assign_cohorts(activity, grain, entity=entity, time=time)
        .groupBy(col("cohort").alias(f"signup_{grain}"))
        .agg(
            count_if(col("age") == 0).alias("total_users"),
            *[
                count_if(condition).alias(name)
                for name, condition in age_conditions.items()
            ],
        )
        .withColumns(
            {f"pct_{name}": safe_divide(name, "total_users") for name in age_conditions}
        )
    )


def period_retention(
    activity: DataFrame,
    grain: Grain = "month",
    *,
    entity: str = "user_id",
    time: str = "event_time",
    drop_last: bool = False,
) -> DataFrame:
    """Count each period's active users who are retained or churned in the next period.

    Both counts are reported in the earlier period. The last period has no successor, so all its
    users appear churned; ``drop_last`` excludes it.
    """
    next_period = lead("period").over(Window.partitionBy(entity).orderBy("period"))
    counts = (
        aggregate_active_periods(activity, grain, entity=entity, time=time)
        .withColumn("following", next_period)
        .groupBy("period")
        .agg(
            count("*").alias("active_users"),
            count_if(periods_between("period", "following", grain) == 1).alias(
                "retained_users"
            ),
        )
    )
    if drop_last:
        latest_period = F.max("period").over(unpartitioned_window())
        counts = (
            counts.withColumn("latest", latest_period)
            .filter("period < latest")
            .drop("latest")
        )
    churned_users = col("active_users") - col("retained_users")
    return counts.withColumns(
        {
            "churned_users": churned_users,
            "retention_rate": safe_divide("retained_users", "active_users"),
            "churn_rate": safe_divide(churned_users, "active_users"),
        }
    ).withColumnRenamed("period", grain)


def user_lifecycle(
    activity: DataFrame,
    grain: Grain = "month",
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Count each period's active users as new, returning or resurrected.

    New users have no prior activity, returning users were active in the previous period, and
    resurrected users were last active before that.
    """
    previous_period = lag("period").over(Window.partitionBy(entity).orderBy("period"))
    periods_since_active = periods_between("previous", "period", grain)
    return (
        aggregate_active_periods(activity, grain, entity=entity, time=time)
        .withColumn("previous", previous_period)
        .groupBy(col("period").alias(grain))
        .agg(
            count_if(periods_since_active.isNull()).alias("new_users"),
            count_if(periods_since_active == 1).alias("returning_users"),
            count_if(periods_since_active > 1).alias("resurrected_users"),
        )
    )


def window_retention(
    users: DataFrame,
    events: DataFrame,
    windows: Mapping[str, tuple[int, int]],
    *,
    entity: str = "user_id",
    time: str = "event_time",
    signup: str = "signup_date",
) -> DataFrame:
    """Return the ``cohort_size`` and the active user count in each day window, per signup date.

    ``windows`` maps an output column to its first and last day, both inclusive; the signup day is
    day 0. ``users`` has one row per user, and users without events still count towards the cohort.
    """
    active_days = aggregate_active_periods(events, "day", entity=entity, time=time)
    days_since_signup = datediff("period", signup)
    return (
        non_null(users, signup)
        .select(entity, col(signup).cast("date"))
        .join(active_days, entity, "left")
        .groupBy(entity, signup)
        .agg(
            *[
                bool_or(days_since_signup.between(*bounds)).alias(name)
                for name, bounds in windows.items()
            ]
        )
        .groupBy(signup)
        .agg(
            count("*").alias("cohort_size"),
            *[count_if(name).alias(name) for name in windows],
        )
    )


def time_to_return(
    activity: DataFrame, grain: Grain = "month", *, entity: str, time: str
) -> DataFrame:
    """Compute each ``cohort``'s size, how many ``returned`` on a later day, and the time to return.

    ``median_days`` and ``p90_days`` are exact, interpolated percentiles of the days between the
    first and second active day. Spark computes them from a count per distinct value, and the date
    range bounds the number of distinct values.
    """
    entity_window = Window.partitionBy(entity).orderBy("period")
    days_to_return = datediff(lead("period").over(entity_window), "period")
    quantiles = percentile("wait", [0.5, 0.9])
    return (
        aggregate_active_periods(activity, "day", entity=entity, time=time)
        .withColumns(
            {"wait": days_to_return, "visit": row_number().over(entity_window)}
        )
        .filter(col("visit") == 1)
        .groupBy(truncate_to_period("period", grain).alias("cohort"))
        .agg(
            count("*").alias("cohort_size"),
            count("wait").alias("returned"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def fit_power_law(retention: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit ``retention_rate = scale * age ** exponent`` to each cohort of ``cohort_retention``.

    Uses log-log least squares regression over ages of at least 1 with positive retention.
    ``points`` is the number of ages used in the fit.
    """
    log_rate = log("retention_rate")
    log_age = log("age")
    return (
        retention.filter((col("age") >= 1) & (col("retention_rate") > 0))
        .groupBy("cohort")
        .agg(
            count("*").alias("points"),
            exp(regr_intercept(log_rate, log_age)).alias("scale"),
            regr_slope(log_rate, log_age).alias("exponent"),
        )
        .filter(col("points") >= min_points)
    )
