"""Predict which monthly active users will churn in the following month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    lag,
    last_day,
    lead,
    log,
    log1p,
    when,
    zeroifnull,
)

from growthlens.functions.periods import (
    truncate_bound,
    count_distinct_days_in_month,
    truncate_to_period,
    periods_between,
)
from growthlens.models.glm import fit_glm, logistic
from growthlens.operators.quality import non_null
from growthlens.plans.lineage import materialize


def _build_user_months(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return month-end activity stats and the ``churned`` label per user and active ``month``."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    month = col("month")
    is_consecutive = lag(month).over(user_window) == add_months(month, -1)
    return (
        non_null(events, "user_id", "event_time")
        .groupBy("user_id", truncate_to_period("event_time", "month").alias("month"))
        .agg(
            count_distinct_days_in_month("event_time").alias("days"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumns(
            {
                "days_month_before": when(
                    is_consecutive, lag("days").over(user_window)
                ),
                "days_so_far": F.sum("days").over(user_window),
                "months_so_far": count("*").over(user_window),
                "first_month": F.min(month).over(user_window),
                "churned": ~lead(month)
                .over(user_window)
                .eqNullSafe(add_months(month, 1)),
            }
        )
        .join(users.select("user_id", "signup_date"), "user_id", "left")
    )


def _build_features() -> dict[str, Column]:
    months_observed = periods_between("first_month", "month", "month") + 1
    return {
        "active_days": log("days"),
        "active_days_month_before": log1p(zeroifnull("days_month_before")),
        "usual_active_days": log(col("days_so_far") / col("months_so_far")),
        "idle_weeks": datediff(last_day("month"), "last_seen") / 7,
        "active_months": log("months_so_far"),
        "share_of_months_active": col("months_so_far") / months_observed,
        "is_first_month": months_observed == 1,
        "is_signup_month": truncate_to_period("signup_date", "month").eqNullSafe(
            col("month")
        ),
    }


def predict_churn(events: DataFrame, users: DataFrame, month: date) -> DataFrame:
    """Return ``churn_probability`` and the ``churned`` label for each user active in ``month``.

    A logistic regression is trained on all earlier months, each labelled by the following month.
    Events after ``month`` affect only the ``churned`` column, which is included for evaluation.
    """
    scored_month = truncate_bound(month, "month")
    examples = materialize(
        _build_user_months(events, users).filter(col("month") <= scored_month)
    )
    history = examples.filter(col("month") < scored_month)
    model = fit_glm(history, _build_features(), col("churned"), "binomial")
    return examples.filter(col("month") == scored_month).select(
        "user_id", logistic(model.score()).alias("churn_probability"), "churned"
    )
