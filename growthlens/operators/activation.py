"""Activation metrics: whether users perform key actions in their first days after signup.

``users`` has one row per ``user_id``, with the ``signup_date``. ``events`` has ``user_id``,
``event_time`` and ``event_type``.

For tables with other column names, pass a ``columns`` mapping such as ``{"event_type": "action"}``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    when,
)

from growthlens.functions.numbers import safe_divide
from growthlens.functions.periods import truncate_to_period, periods_between
from growthlens.operators.calendar import fill_series_gaps
from growthlens.operators.naming import takes_column_names
from growthlens.operators.quality import non_null
from growthlens.plans.windows import unpartitioned_window


@dataclass(frozen=True)
class OnboardingWindow:
    """The interval in which actions count: from 00:00 on the signup date to 00:00 ``days`` later.

    Both bounds are inclusive. ``whole_days`` extends the interval to the end of the last day.
    """

    days: int = 7
    whole_days: bool = False

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp is within the window starting on the row's ``signup_date``."""
        comparison_time = timestamp.cast("date") if self.whole_days else timestamp
        return comparison_time.between(
            col("signup_date"), date_add("signup_date", self.days)
        )


FIRST_WEEK = OnboardingWindow()


def get_daily_first_actions(events: DataFrame, actions: Mapping[str, str]) -> DataFrame:
    """Return the earliest timestamp of each action per user and ``day``.

    The onboarding window starts at midnight, so if any of a day's actions falls within it, the
    earliest one does too.
    """
    event_type = col("event_type")
    event_time = col("event_time")
    return (
        non_null(events, "user_id", "event_time")
        .groupBy("user_id", truncate_to_period(event_time, "day").alias("day"))
        .agg(
            *[
                F.min(when(event_type == action, event_time)).alias(name)
                for name, action in actions.items()
            ]
        )
    )


@takes_column_names
def first_actions(
    users: DataFrame,
    events: DataFrame,
    actions: Mapping[str, str],
    onboarding: OnboardingWindow = FIRST_WEEK,
) -> DataFrame:
    """Return each signed-up user's earliest timestamp per action during onboarding, or null.

    ``actions`` maps output column names to event types.
    """
    action_events = events.filter(col("event_type").isin(*actions.values()))
    onboarding_times = {
        name: when(onboarding.holds(col(name)), col(name)) for name in actions
    }
    return (
        non_null(users, "signup_date")
        .select("user_id", "signup_date")
        .join(get_daily_first_actions(action_events, actions), "user_id", "left")
        .groupBy("user_id", "signup_date")
        .agg(
            *[
                F.min(timestamp).alias(name)
                for name, timestamp in onboarding_times.items()
            ]
        )
    )


@takes_column_names
def activation(
    users: DataFrame,
    events: DataFrame,
    goals: Mapping[str, Sequence[str]],
    onboarding: OnboardingWindow = FIRST_WEEK,
) -> DataFrame:
    """Count ``signed_up_users`` and the users who completed each goal, per ``signup_month``.

    ``goals`` maps each output column name to the event types that must all occur during
    onboarding, in any order.
    """
    required_actions = sorted(
        {action for actions in goals.values() for action in actions}
    )
    action_by_col = {
        f"action_{index}": action for index, action in enumerate(required_actions)
    }

    def has_completed_all(actions: Sequence[str]) -> Column:
        return reduce(
            and_,
            [
                isnotnull(name)
                for name in action_by_col
                if action_by_col[name] in actions
            ],
        )

    return (
        first_actions(users, events, action_by_col, onboarding)
        .groupBy(truncate_to_period("signup_date", "month").alias("signup_month"))
        .agg(
            count("*").alias("signed_up_users"),
            *[
                count_if(has_completed_all(actions)).alias(goal)
                for goal, actions in goals.items()
            ],
        )
    )


@takes_column_names
def retention_by_activation(
    users: DataFrame,
    events: DataFrame,
    action: str,
    onboarding: OnboardingWindow = FIRST_WEEK,
) -> DataFrame:
    """Compute monthly retention per ``signup_month`` cohort, split by the ``activated`` flag.

    A user is activated if they performed the action during onboarding. Every cohort has a row for
    each ``month_number`` up to the month of the latest event across all users.
    """
    # Union the signup rows (null `day`) with the daily activity so that both share one shuffle.
    user_window = Window.partitionBy("user_id")
    user_months = (
        get_daily_first_actions(events, {"acted_at": action})
        .unionByName(users.select("user_id", "signup_date"), allowMissingColumns=True)
        .withColumn("signup_date", F.max("signup_date").over(user_window))
        .groupBy(
            "user_id", "signup_date", truncate_to_period("day", "month").alias("month")
        )
        .agg(count_if(onboarding.holds(col("acted_at"))).alias("actions"))
        .withColumn("activated", F.max("actions").over(user_window) > 0)
    )
    is_signup = col("month").isNull()
    signup_month = truncate_to_period("signup_date", "month").alias("signup_month")
    cohort_counts = (
        user_months.groupBy(signup_month, "activated", "month")
        .agg(
            count_if(is_signup).alias("cohort_size"),
            count("month").alias("retained_users"),
        )
        .withColumn("horizon", F.max("month").over(unpartitioned_window()))
        .filter(col("signup_month") <= col("horizon"))
    )
    filled_counts = fill_series_gaps(
        cohort_counts.withColumn("period", coalesce("month", "signup_month")),
        "month",
        by=["signup_month", "activated"],
        totals=["retained_users"],
        balances=["cohort_size"],
        first=col("signup_month"),
        last=col("horizon"),
    )
    return filled_counts.select(
        "signup_month",
        "activated",
        periods_between("signup_month", "period", "month").alias("month_number"),
        "cohort_size",
        "retained_users",
        safe_divide("retained_users", "cohort_size").alias("retention_rate"),
    )
