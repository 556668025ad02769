"""Customer lifetime value: predicted revenue per shop customer over the coming months.

The prediction is the product of the customer's recency-weighted order frequency (``pace``), a
learned multiplier for how much of that frequency similar customers sustain, and their average order
value. A single model covers customers of all sizes.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from growthlens.functions.numbers import safe_divide, total
from growthlens.models.glm import fit_glm
from growthlens.operators.quality import non_null
from growthlens.plans.lineage import materialize

# Half-life of the exponential decay applied to each order's weight in `pace`.
_HALF_LIFE_DAYS = 180

_RECENT_DAYS = 28


def _customer_snapshot_agg(cutoff: Column, horizon_months: int) -> Column:
    """Build a struct aggregate of a customer's pre-cutoff history and orders within the horizon."""
    days_ago = datediff(cutoff, "order_date")
    revenue = col("revenue")
    is_past = days_ago > 0
    is_in_horizon = ~is_past & (col("order_date") < add_months(cutoff, horizon_months))
    # Scale the weights to integer millionths so that their sum doesn't depend on row order.
    decay_weight = ceil(F.pow(0.5, days_ago / _HALF_LIFE_DAYS) * 1e6)
    return struct(
        count_if(is_past).alias("orders"),
        count_if(days_ago.between(1, _RECENT_DAYS)).alias("recent_orders"),
        total(when(is_past, revenue)).alias("past_revenue"),
        (F.sum(when(is_past, decay_weight)) / 1e6).alias("pace"),
        F.min(when(is_past, days_ago - 1)).alias("days_idle"),
        F.max(when(is_past, days_ago)).alias("days_known"),
        count_if(is_in_horizon).alias("next_orders"),
        total(when(is_in_horizon, revenue)).alias("next_revenue"),
    )


def _build_features() -> dict[str, Column]:
    idle_share = col("days_idle") / col("days_known")
    uncertainty = 1 / sqrt(1 + col("pace"))
    expected_recent_orders = col("pace") * math.log(2) * _RECENT_DAYS / _HALF_LIFE_DAYS
    return {
        "days_idle": log1p("days_idle"),
        # Customer tenure matters only to the extent that the order frequency is still uncertain.
        "days_known": log(col("days_known") + 30) * uncertainty,
        "idle_share": idle_share,
        "orders_overdue": log1p(idle_share * (col("orders") - 1)),
        "few_orders": 1 / col("orders"),
        "slow_pace": 1 / (1 + col("pace")),
        "pace_uncertainty": uncertainty,
        "recent_rate": log((col("recent_orders") + 1) / (expected_recent_orders + 1)),
    }


def predict_revenue(
    purchases: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return ``past_revenue`` and ``predicted_revenue`` per customer acquired before the cutoff.

    The model is trained on customer snapshots from ``horizon_months`` before the cutoff, labelled
    with their orders between then and the cutoff. Purchases on or after the cutoff contribute only
    to ``next_revenue``, which is included for evaluation.
    """
    cutoff_col = lit(cutoff)
    snapshots = materialize(
        non_null(purchases, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            _customer_snapshot_agg(
                add_months(cutoff_col, -horizon_months), horizon_months
            ).alias("earlier"),
            _customer_snapshot_agg(cutoff_col, horizon_months).alias("now"),
        )
    )
    has_history = col("orders") > 0
    training_df = snapshots.select("earlier.*").filter(has_history)
    scoring_df = snapshots.select("customer_id", "now.*").filter(has_history)

    frequency = col("pace")
    model = fit_glm(
        training_df,
        _build_features(),
        col("next_orders") / frequency,
        "poisson",
        weight=frequency,
    )
    predicted_orders = frequency * exp(model.score())

    # Smooth each customer's average order value with one pseudo-order at the global average.
    global_avg_value = scoring_df.agg(
        safe_divide(F.sum("past_revenue"), F.sum("orders"))
    ).scalar()
    order_value = greatest(
        (col("past_revenue") + global_avg_value) / (col("orders") + 1), lit(0.0)
    )
    predicted_revenue = (predicted_orders * order_value).alias("predicted_revenue")
    return scoring_df.select(
        "customer_id", "past_revenue", predicted_revenue, "next_revenue"
    )
