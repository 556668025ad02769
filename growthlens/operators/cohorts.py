"""Cohort assignment by first activity, with retention and revenue metrics by cohort age.

An entity's cohort is always its first period in the full history; date ranges apply afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from growthlens.functions.numbers import safe_divide_rounded, total
from growthlens.functions.periods import (
    Bound,
    Grain,
    truncate_bound,
    truncate_to_period,
    periods_between,
)
from growthlens.operators.calendar import fill_series_gaps, explode_periods
from growthlens.operators.quality import non_null
from growthlens.plans.windows import unpartitioned_window


def aggregate_active_periods(
    activity: DataFrame,
    grain: Grain,
    *,
    entity: str,
    time: str,
    by: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate activity to one row per entity and active ``period``, summing ``amounts``."""
    period_activity = non_null(activity, entity, time).select(
        *by, entity, truncate_to_period(time, grain).alias("period"), *amounts
    )
    if not amounts:
        return period_activity.distinct()
    return period_activity.groupBy(*by, entity, "period").agg(
        *[total(name).alias(name) for name in amounts]
    )


def assign_cohorts(
    activity: DataFrame,
    grain: Grain = "month",
    *,
    entity: str,
    time: str,
    by: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Return the output of ``aggregate_active_periods`` with ``cohort`` and ``age`` added.

    ``cohort`` is the entity's first period and ``age`` is the number of periods since then. With
    ``by``, an entity is assigned a separate cohort in each group.
    """
    active_periods = aggregate_active_periods(
        activity, grain, entity=entity, time=time, by=by, amounts=amounts
    )
    cohort = F.min("period").over(Window.partitionBy(*by, entity))
    age = periods_between("cohort", "period", grain)
    return active_periods.withColumn("cohort", cohort).select(
        *by, entity, "cohort", "period", age.alias("age"), *amounts
    )


def aggregate_cohorts(
    assigned: DataFrame,
    grain: Grain = "month",
    *,
    by: Sequence[str] = (),
    amounts: Sequence[str] = (),
    dense: bool = False,
    horizon: Bound = None,
) -> DataFrame:
    """Aggregate the output of ``assign_cohorts`` by ``cohort`` and ``age``, up to the horizon.

    Returns ``cohort_size``, the number of members ``retained`` at that age, and the summed
    ``amounts``. Ages without activity are omitted unless ``dense`` is set, which zero-fills them
    through the horizon or, if there is no horizon, through the cohort's last activity.
    """
    metric_cols = ["retained", *amounts]
    members = assigned.withColumn("retained", lit(1))
    if dense:
        cohort_totals = fill_series_gaps(
            members, grain, by=[*by, "cohort"], totals=metric_cols, last=horizon
        )
    else:
        if horizon is not None:
            members = members.filter(col("period") <= truncate_bound(horizon, grain))
        cohort_totals = members.groupBy(*by, "cohort", "period").agg(
            *[F.sum(name).alias(name) for name in metric_cols]
        )
    cohort_window = Window.partitionBy(*by, "cohort").orderBy("age")
    return cohort_totals.withColumn(
        "age", periods_between("cohort", "period", grain)
    ).select(
        *by,
        "cohort",
        "age",
        first("retained").over(cohort_window).alias("cohort_size"),
        *metric_cols,
    )


def cohort_grid(
    activity: DataFrame,
    grain: Grain = "month",
    *,
    entity: str,
    time: str,
    horizon: Bound = None,
) -> DataFrame:
    """Build one row per ``cohort`` and ``period`` from the cohort's start through the horizon.

    Each row includes the ``age``. The horizon defaults to the period of the latest activity.
    """
    cohorts = (
        non_null(activity, entity, time)
        .groupBy(entity)
        .agg(F.min(time).alias("earliest"), F.max(time).alias("latest"))
        .groupBy(truncate_to_period("earliest", grain).alias("cohort"))
        .agg(F.max("latest").alias("latest"))
    )
    if horizon is None:
        horizon = F.max("latest").over(unpartitioned_window())
    cohort_ranges = cohorts.select(
        "cohort", truncate_bound(horizon, grain).alias("horizon")
    )
    return explode_periods(cohort_ranges, col("cohort"), col("horizon"), grain).select(
        "cohort", "period", periods_between("cohort", "period", grain).alias("age")
    )


def revenue_retention(
    purchases: DataFrame, grain: Grain = "month", *, entity: str, time: str, amount: str
) -> DataFrame:
    """Divide a cohort's ``revenue`` at each age with purchases by its age-0 ``initial_revenue``."""
    assigned = assign_cohorts(
        purchases, grain, entity=entity, time=time, amounts=[amount]
    )
    initial_revenue = first(amount).over(Window.partitionBy("cohort").orderBy("age"))
    return (
        aggregate_cohorts(assigned, grain, amounts=[amount])
        .select(
            "cohort",
            "age",
            col(amount).alias("revenue"),
            initial_revenue.alias("initial_revenue"),
        )
        .withColumn(
            "revenue_retention_rate",
            safe_divide_rounded("revenue", "initial_revenue", 4),
        )
    )


def ltv_curve(
    purchases: DataFrame,
    grain: Grain = "month",
    *,
    entity: str,
    time: str,
    amount: str,
    dense: bool = True,
) -> DataFrame:
    """Compute ``cumulative_ltv``: cumulative revenue by age over cohort size, to two decimals."""
    assigned = assign_cohorts(
        purchases, grain, entity=entity, time=time, amounts=[amount]
    )
    cumulative_revenue = F.sum(amount).over(Window.partitionBy("cohort").orderBy("age"))
    return (
        aggregate_cohorts(assigned, grain, amounts=[amount], dense=dense)
        .withColumn("earned", cumulative_revenue)
        .select(
            "cohort",
            "age",
            safe_divide_rounded("earned", "cohort_size", 2).alias("cumulative_ltv"),
        )
    )
