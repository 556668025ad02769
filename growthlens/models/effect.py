"""Estimate the causal effect of a user's first action on engagement.

Pre/post comparisons and comparisons with all other users are confounded, because engaged users try
more features. Instead, the day of a user's first action is matched with active days of users not
yet treated, stratified by month, tenure, lifetime and recent active days, and event volume. The
difference in subsequent active days is the average treatment effect on the treated (ATT), assuming
no unmeasured confounding.

Some control users cross over to treatment during follow-up. Excluding them would condition on the
future, so they are kept, and the difference is scaled up to correct for the fraction of follow-up
they spent treated. This is exact for a persistent effect and underestimates one that decays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from growthlens.functions.numbers import safe_divide, total
from growthlens.functions.periods import truncate_to_period
from growthlens.operators.quality import non_null

# A user contributes many control days, so the standard error is clustered by user hash bucket.
_NUM_USER_BUCKETS = 100

# The 97.5th percentiles of Student's t distribution with 1 to 9 degrees of freedom.
_T_CRITICAL_VALUES = [12.706, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262]

_STRATUM_COLUMNS = ("tenure", "month", "experience", "habit", "busyness")


def _tenure_bucket(days: Column) -> Column:
    return (
        when(days.isNull(), "unknown")
        .when(days <= 0, "signup_day")
        .when(days <= 7, "first_week")
        .when(days <= 90, "first_quarter")
        .otherwise("established")
    )


def _t_critical_value(dof: Column) -> Column:
    approximation = 1.96 + 2.37 / dof + 3.1 / dof**2
    return coalesce(get(lit(_T_CRITICAL_VALUES), dof.cast("int") - 1), approximation)


def _log_end_date(events: DataFrame) -> Column:
    """Return the latest event date, ignoring events timestamped after they were received."""
    if "received_at" in events.columns:
        events = events.filter(col("event_time") <= col("received_at"))
    return events.agg(F.max("event_time").cast("date")).scalar()


def _build_candidate_days(
    events: DataFrame, users: DataFrame, action: str, window_days: int
) -> DataFrame:
    """Return each user's active days through the day they first ``acted``, with stratum columns.

    ``before`` and ``after`` count active days in the preceding and following windows, and
    ``unexposed`` is the fraction of follow-up before the user's first action. ``followed`` is true
    if the event log covers the full follow-up window.
    """
    valid_events = non_null(events, "user_id", "event_time")
    is_action = col("event_type").eqNullSafe(action)
    day_number = col("day_number")
    user_window = Window.partitionBy("user_id").orderBy(day_number)
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        valid_events.groupBy(
            "user_id", truncate_to_period("event_time", "day").alias("day")
        )
        .agg(
            bool_or(is_action).alias("acted"),
            count_if(~is_action).alias("other_events"),
        )
        .withColumn("day_number", unix_date("day"))
        .withColumns(
            {
                "visit": row_number().over(user_window),
                "before": count("*").over(user_window.rangeBetween(-window_days, -1)),
                "after": count("*").over(user_window.rangeBetween(1, window_days)),
                "days_to_action": F.min(when(col("acted"), day_number)).over(
                    full_window
                )
                - day_number,
            }
        )
        .withColumn("unexposed", least(col("days_to_action") / window_days, lit(1.0)))
        .filter(col("unexposed") >= 0)
        .withColumn("days_left", datediff(_log_end_date(valid_events), "day"))
        .filter(col("days_left") >= 0)
        .withColumn("followed", col("days_left") >= window_days)
        .join(users.select("user_id", "signup_date"), "user_id", "left")
        .withColumns(
            {
                "tenure": _tenure_bucket(datediff("day", "signup_date")),
                "month": truncate_to_period("day", "month"),
                "experience": floor(log2("visit")),
                "habit": floor(2 * sqrt("before")),
                "busyness": floor(log2(col("other_events") + 1)),
            }
        )
    )


def _aggregate_matched_strata(candidates: DataFrame) -> DataFrame:
    """Aggregate treated (``actors``) and control (``others``) days by stratum and user bucket.

    ``weight`` reweights a stratum's controls to match its treated count, and ``expected`` is the
    stratum's mean control outcome.
    """
    has_follow_up = col("followed")
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    is_treated = has_follow_up & col("acted")
    is_control = has_follow_up & ~col("acted")
    user_bucket = pmod(xxhash64("user_id"), lit(_NUM_USER_BUCKETS)).alias("group")
    strata = candidates.groupBy(*_STRATUM_COLUMNS, user_bucket).agg(
        count_if(is_treated).alias("actors"),
        count_if(is_control).alias("others"),
        count_if(~has_follow_up & col("acted")).alias("too_recent"),
        total(when(has_follow_up, col("unexposed"))).alias("unexposed"),
        *[
            total(when(in_arm, col(period))).alias(f"{arm}_{period}")
            for arm, in_arm in (("actors", is_treated), ("others", is_control))
            for period in ("before", "after")
        ],
    )
    weight = safe_divide(
        F.sum("actors").over(stratum_window), F.sum("others").over(stratum_window)
    )
    expected = safe_divide(
        F.sum("others_after").over(stratum_window), F.sum("others").over(stratum_window)
    )
    return strata.withColumns({"weight": weight, "expected": expected})


def _aggregate_by_user_bucket(strata: DataFrame) -> DataFrame:
    """Roll up strata by tenure and user bucket, adding the residual gain as ``deviation``."""
    weight = col("weight")
    expected = col("expected")
    is_matched = weight > 0
    treated_residual = col("actors_after") - col("actors") * expected
    control_residual = col("others_after") - col("others") * expected
    sums = {
        "actors": col("actors"),
        "others": col("others"),
        "too_recent": col("too_recent"),
        "all_actors_after": col("actors_after"),
        "all_others_after": col("others_after"),
        "all_unexposed": col("unexposed"),
        "matched": when(is_matched, col("actors")),
        "compared": when(is_matched, col("others")),
        "actors_before": when(is_matched, col("actors_before")),
        "actors_after": when(is_matched, col("actors_after")),
        "others_before": weight * col("others_before"),
        "others_after": weight * col("others_after"),
        "unexposed": weight * col("unexposed"),
        "gain": treated_residual - weight * control_residual,
    }
    tenure_window = Window.partitionBy("tenure")
    mean_gain = safe_divide(
        F.sum("gain").over(tenure_window), F.sum("matched").over(tenure_window)
    )
    return (
        strata.withColumn("tenure", explode(array("tenure", lit("all"))))
        .groupBy("tenure", "group")
        .agg(*[total(value).alias(name) for name, value in sums.items()])
        .withColumn("deviation", col("gain") - col("matched") * mean_gain)
    )


def estimate_first_action_effect(
    events: DataFrame, users: DataFrame, action: str, window_days: int = 28
) -> DataFrame:
    """Estimate the ``effect`` of a first action on active days in the next ``window_days``.

    Returns one row per ``tenure`` at the time of the action, plus one for ``"all"``. Each has a 95%
    confidence interval, the pre- and post-period means of the treated and control groups for
    checking balance, and the ``naive_difference`` from the same comparison without matching.

    Users who first acted within ``window_days`` of the log's end have incomplete follow-up and are
    counted as ``too_recent_first_timers``. The interval uses Student's t, so it widens when matches
    are few. It is null only if they all fall into one user bucket, leaving no variance to estimate.
    """

    def mean(numerator: str, denominator: str = "matched") -> Column:
        return safe_divide(F.sum(numerator), F.sum(denominator))

    naive_diff = mean("all_actors_after", "actors") - mean("all_others_after", "others")
    effect = mean("gain", "unexposed")
    uncorrected_se = safe_divide(sqrt(F.sum(col("deviation") ** 2)), F.sum("unexposed"))
    n_buckets = count_if(col("matched") > 0)
    dof = when(n_buckets > 1, n_buckets - 1)
    standard_error = uncorrected_se * sqrt(n_buckets / dof)
    metrics = {
        "active_days_before": mean("actors_before"),
        "comparison_days_before": mean("others_before"),
        "active_days_after": mean("actors_after"),
        "comparison_days_after": mean("others_after"),
        "naive_difference": safe_divide(naive_diff, mean("all_unexposed", "others")),
        "effect": effect,
        "standard_error": standard_error,
        "effect_low": effect - _t_critical_value(dof) * standard_error,
        "effect_high": effect + _t_critical_value(dof) * standard_error,
    }
    return (
        _aggregate_by_user_bucket(
            _aggregate_matched_strata(
                _build_candidate_days(events, users, action, window_days)
            )
        )
        .groupBy("tenure")
        .agg(
            F.sum("actors").alias("first_timers"),
            F.sum("too_recent").alias("too_recent_first_timers"),
            F.sum("matched").alias("matched_first_timers"),
            F.sum("compared").alias("comparisons"),
            *[F.round(value, 6).alias(name) for name, value in metrics.items()],
        )
        .filter(col("first_timers") + col("too_recent_first_timers") > 0)
    )
