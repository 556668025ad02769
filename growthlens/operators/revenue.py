"""Monthly recurring revenue (MRR) and net revenue retention (NRR).

``subscriptions`` has one row per term: ``subscription_id``, ``account_id``, ``seats``, ``mrr``,
``start_date`` and ``end_date``. ``accounts`` has one row per ``account_id``. Nothing is prorated.

For tables with other column names, pass ``columns``, such as ``{"end_date": "ended_on"}``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    stack,
    when,
)

from growthlens.functions.numbers import safe_divide, safe_divide_rounded
from growthlens.functions.periods import (
    Bound,
    truncate_bound,
    count_distinct_days_in_month,
    truncate_to_period,
    periods_between,
)
from growthlens.operators.calendar import build_calendar_spine, fill_series_gaps
from growthlens.operators.cohorts import aggregate_active_periods
from growthlens.operators.intervals import (
    compute_coverage_changes,
    intervals_to_deltas,
    compute_monthly_coverage,
    filter_valid_intervals,
)
from growthlens.operators.naming import takes_column_names
from growthlens.operators.quality import non_null
from growthlens.operators.ranking import top_n
from growthlens.operators.timeseries import with_previous_values
from growthlens.plans.lineage import materialize


def _earliest_start_date(terms: DataFrame) -> Column:
    return terms.agg(F.min("start_date")).scalar()


def _latest_start_date(terms: DataFrame) -> Column:
    return terms.agg(F.max("start_date")).scalar()


def _paid_terms(subscriptions: DataFrame) -> DataFrame:
    return non_null(subscriptions, "account_id", "start_date").filter(col("mrr") > 0)


def _month_end_coverage_changes(
    subscriptions: DataFrame, amounts: list[str]
) -> DataFrame:
    """Compute coverage changes per account, counting only terms active at month end."""
    start = truncate_to_period("start_date", "month")
    end = truncate_to_period(date_add("end_date", 1), "month")
    return compute_coverage_changes(
        filter_valid_intervals(subscriptions), "account_id", start, end, amounts
    )


@takes_column_names
def monthly_mrr(
    subscriptions: DataFrame, first: Bound = None, last: Bound = None
) -> DataFrame:
    """Return the distinct active customers, active subscriptions and MRR for each ``month``."""
    terms = filter_valid_intervals(subscriptions, first, last)
    coverage_delta = col("cover_change")
    customer_deltas = compute_monthly_coverage(terms, "account_id").select(
        "period", coverage_delta.alias("active_customers")
    )
    subscription_deltas = compute_monthly_coverage(
        terms, "subscription_id", ["mrr"]
    ).select(
        "period",
        coverage_delta.alias("active_subscriptions"),
        col("mrr_change").alias("mrr"),
    )
    return fill_series_gaps(
        customer_deltas.unionByName(subscription_deltas, allowMissingColumns=True),
        "month",
        balances=["active_customers", "active_subscriptions", "mrr"],
        first=first,
        last=last,
    ).withColumnRenamed("period", "month")


@takes_column_names
def daily_mrr(subscriptions: DataFrame, accounts: DataFrame, by: str) -> DataFrame:
    """Return ``active_accounts`` and ``mrr`` per account group and ``day``.

    The range spans the earliest through the latest start date. Accounts missing from ``accounts``
    fall into the null group.
    """
    terms = non_null(filter_valid_intervals(subscriptions), "account_id")
    deltas = (
        compute_coverage_changes(
            terms, "account_id", col("start_date"), date_add("end_date", 1), ["mrr"]
        )
        .join(accounts.select("account_id", by), "account_id", "left")
        .withColumns({"active_accounts": col("cover_change"), "mrr": col("mrr_change")})
    )
    return fill_series_gaps(
        deltas,
        "day",
        by=[by],
        balances=["active_accounts", "mrr"],
        first=_earliest_start_date(terms),
        last=_latest_start_date(terms),
    ).withColumnRenamed("period", "day")


@takes_column_names
def nrr_curve(
    subscriptions: DataFrame,
    first: Bound = None,
    last: Bound = None,
    include_empty: bool = False,
) -> DataFrame:
    """Compute how much of each monthly ``cohort``'s initial MRR is retained at each ``age``.

    Each term belongs to the cohort of its own start month, so there is no expansion and ``nrr``
    never increases. The range defaults to the earliest and latest start dates. ``include_empty``
    also returns months with no new terms, with a null ``initial_mrr``.
    """
    terms = filter_valid_intervals(subscriptions, last=last)
    if first is None:
        first = _earliest_start_date(terms)
    else:
        terms = terms.filter(col("start_date") >= truncate_bound(first, "month"))
    if last is None:
        last = _latest_start_date(terms)

    deltas = intervals_to_deltas(
        terms.withColumn("cohort", truncate_to_period("start_date", "month")),
        ["cohort"],
        col("cohort"),
        add_months(truncate_to_period("end_date", "month"), 1),
        ["mrr"],
    ).withColumnRenamed("sign", "terms")
    if include_empty:
        month_spine = build_calendar_spine(
            subscriptions.sparkSession, first, last, "month"
        )
        cohorts = month_spine.withColumn("cohort", col("period"))
        deltas = deltas.unionByName(cohorts, allowMissingColumns=True)
    cohort_series = fill_series_gaps(
        deltas, "month", by=["cohort"], balances=["terms", "mrr"], last=last
    )
    cohort_window = Window.partitionBy("cohort").orderBy("period")
    return cohort_series.select(
        "cohort",
        periods_between("cohort", "period", "month").alias("age"),
        col("mrr").alias("remaining_mrr"),
        F.first(when(col("terms") > 0, col("mrr")))
        .over(cohort_window)
        .alias("initial_mrr"),
    ).withColumn("nrr", safe_divide_rounded("remaining_mrr", "initial_mrr", 4))


@takes_column_names
def mrr_bridge(subscriptions: DataFrame) -> DataFrame:
    """Reconcile each month's opening and closing MRR by classifying account-level movements.

    Account MRR is measured at month end. The five movements are reported as absolute values.
    The range spans the earliest through the latest start date of a paid term.
    """
    paid_terms = _paid_terms(subscriptions)
    current_mrr = col("mrr")
    mrr_delta = col("mrr_change")
    is_activation = mrr_delta == current_mrr
    is_first_change = col("change_number") == 1
    movements = {
        "new_mrr": is_first_change,
        "reactivated_mrr": is_activation & ~is_first_change,
        "expansion_mrr": (mrr_delta > 0) & ~is_activation,
        "contraction_mrr": (mrr_delta < 0) & (current_mrr > 0),
        "churned_mrr": current_mrr == 0,
    }
    account_window = Window.partitionBy("account_id").orderBy("period")
    classified = (
        _month_end_coverage_changes(paid_terms, ["mrr"])
        .filter(mrr_delta != 0)
        .withColumn("change_number", row_number().over(account_window))
        .withColumns(
            {
                name: when(condition, F.abs(mrr_delta))
                for name, condition in movements.items()
            }
        )
        .withColumn("closing_mrr", mrr_delta)
    )
    monthly_totals = fill_series_gaps(
        classified,
        "month",
        totals=["mrr_change", *movements],
        balances=["closing_mrr"],
        first=_earliest_start_date(paid_terms),
        last=_latest_start_date(paid_terms),
    )
    return monthly_totals.select(
        col("period").alias("month"),
        (col("closing_mrr") - mrr_delta).alias("opening_mrr"),
        *movements,
        "closing_mrr",
    )


@takes_column_names
def trailing_nrr(
    subscriptions: DataFrame, accounts: DataFrame, by: str, months: int = 12
) -> DataFrame:
    """Compute net and gross revenue retention for accounts that were paying ``months`` earlier.

    ``nrr`` is ``current_mrr`` divided by the earlier ``base_mrr``, so it includes expansion.
    ``grr`` caps each account at its base MRR. MRR is measured at month end, up to the latest
    start date of a paid term.
    """
    paid_terms = _paid_terms(subscriptions)

    # Each delta applies to an account's current MRR immediately and to its base MRR `months` later.
    mrr_delta = col("mrr_change")
    period = col("period")
    effective_periods = stack(
        lit(2), period, lit(False), add_months(period, months), lit(True)
    )
    account_window = Window.partitionBy("account_id").orderBy("period")
    account_balances = (
        _month_end_coverage_changes(paid_terms, ["mrr"])
        .filter(mrr_delta != 0)
        .select("account_id", mrr_delta, effective_periods.alias("period", "delayed"))
        .select(
            "account_id",
            period,
            F.sum(when(col("delayed"), mrr_delta)).over(account_window).alias("base"),
            F.sum(when(~col("delayed"), mrr_delta))
            .over(account_window)
            .alias("current"),
        )
    )
    metrics = {
        "base_accounts": lit(1),
        "base_mrr": col("base"),
        "current_mrr": col("current"),
        "kept_mrr": least("base", "current"),
    }
    has_base_mrr = col("base") > 0
    deltas = (
        account_balances.withColumns(
            {
                name: when(has_base_mrr, value).otherwise(0)
                for name, value in metrics.items()
            }
        )
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(account_window)
                for name in metrics
            }
        )
        .join(accounts.select("account_id", by), "account_id", "left")
    )
    series = fill_series_gaps(
        deltas,
        "month",
        by=[by],
        balances=[*metrics],
        last=_latest_start_date(paid_terms),
    )
    return series.filter(col("base_accounts") > 0).select(
        by,
        period.alias("month"),
        "base_accounts",
        "base_mrr",
        "current_mrr",
        safe_divide("current_mrr", "base_mrr").alias("nrr"),
        safe_divide("kept_mrr", "base_mrr").alias("grr"),
    )


@takes_column_names
def open_mrr(accounts: DataFrame, subscriptions: DataFrame, by: str) -> DataFrame:
    """Return each account with its group, ``open_terms`` count and their total MRR, ``acct_mrr``.

    A term is open if it has no end date. Both metrics are null for accounts with no open terms.
    """
    account_totals = (
        subscriptions.filter(col("end_date").isNull())
        .groupBy("account_id")
        .agg(count("*").alias("open_terms"), F.sum("mrr").alias("acct_mrr"))
    )
    return accounts.select("account_id", by).join(account_totals, "account_id", "left")


def active_mrr(account_mrr: DataFrame, by: str) -> DataFrame:
    """Sum ``open_mrr`` per group. A group without open terms is kept, with a null total."""
    return account_mrr.groupBy(by).agg(F.sum("acct_mrr").alias("total_active_mrr"))


def top_accounts(account_mrr: DataFrame, by: str, n: int = 2) -> DataFrame:
    """Return the top ``n`` accounts per group by ``open_mrr``, breaking ties by lowest ID."""
    subscribed = non_null(account_mrr, "open_terms").select(
        by, "account_id", "acct_mrr"
    )
    return top_n(subscribed, [by], "acct_mrr", n, tie_breakers=["account_id"])


@takes_column_names
def mrr_change(accounts: DataFrame, subscriptions: DataFrame, by: str) -> DataFrame:
    """Compare open MRR per group and start ``month`` with the group's previous non-empty month.

    This is retained revenue by vintage. Use ``monthly_mrr`` for the MRR active in each month.
    """
    month = truncate_to_period("start_date", "month").alias("month")
    vintages = (
        non_null(subscriptions, "start_date")
        .filter(col("end_date").isNull())
        .groupBy("account_id", month)
        .agg(F.sum("mrr").alias("mrr"))
        .join(accounts.select("account_id", by), "account_id")
        .groupBy(by, "month")
        .agg(F.sum("mrr").alias("total_active_mrr"))
    )
    with_previous = with_previous_values(
        vintages, [by], "month", previous_mrr="total_active_mrr"
    )
    return with_previous.withColumn(
        "mom_change", col("total_active_mrr") - col("previous_mrr")
    )


@takes_column_names
def seat_utilization(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each account's month-end ``seats`` and ``mrr`` with its monthly ``active_users``.

    ``events`` identifies the account by ``company_id``. Only months with events are reported.
    """
    usage = materialize(
        aggregate_active_periods(
            events, "month", entity="user_id", time="event_time", by=["company_id"]
        )
        .groupBy(col("company_id").alias("account_id"), col("period").alias("month"))
        .agg(count("*").alias("active_users"))
    )
    next_change = lead("period").over(
        Window.partitionBy("account_id").orderBy("period")
    )

    def is_in_effect(month: Column) -> Column:
        return (month >= col("period")) & coalesce(
            month < col("next_change"), lit(True)
        )

    return (
        _month_end_coverage_changes(subscriptions, ["seats", "mrr"])
        .withColumn("next_change", next_change)
        .filter("covered")
        .withColumn("months", usage.agg(collect_set("month")).scalar())
        .withColumn("month", explode(F.filter("months", is_in_effect)))
        .select("account_id", "month", "seats", "mrr")
        .join(usage, ["account_id", "month"], "left")
        .fillna(0, "active_users")
        .withColumn("utilization", safe_divide("active_users", "seats"))
    )


@takes_column_names
def usage_by_cover(subscriptions: DataFrame, events: DataFrame) -> DataFrame:
    """Count ``events``, ``active_users`` and ``active_days`` per account, ``month`` and ``cover``.

    ``cover`` is the account's subscription status on a given day: ``paid`` if a paid term is
    active, ``free`` if any other term is active, ``lapsed`` if a term has ended, and otherwise
    ``unsubscribed``. It is computed once per account and day from running sums, which avoids a
    range join between events and terms. Redelivered events are deduplicated.
    """
    account_day_keys = ["account_id", "day"]
    usage = materialize(
        non_null(events, "company_id", "event_time")
        .select(
            "company_id", truncate_to_period("event_time", "day"), "user_id", "event_id"
        )
        .toDF(*account_day_keys, "user_id", "event_id")
        .groupBy(*account_day_keys, "user_id")
        .agg(count_distinct("event_id").alias("events"))
    )
    is_paid = when(col("mrr") > 0, 1).otherwise(0)
    term_boundaries = stack(
        lit(2), "start_date", lit(1), date_add("end_date", 1), lit(-1)
    )
    deltas = filter_valid_intervals(subscriptions).select(
        "account_id", term_boundaries.alias("day", "sign"), is_paid.alias("is_paid")
    )
    timeline = usage.select(*account_day_keys).unionByName(
        deltas, allowMissingColumns=True
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    status = (
        when(F.sum("paid").over(account_window) > 0, "paid")
        .when(F.sum("terms").over(account_window) > 0, "free")
        .when(count("terms").over(account_window) > 0, "lapsed")
        .otherwise("unsubscribed")
    )
    daily_status = (
        non_null(timeline, *account_day_keys)
        .groupBy(*account_day_keys)
        .agg(
            F.sum("sign").alias("terms"),
            F.sum(col("sign") * col("is_paid")).alias("paid"),
        )
        .select(*account_day_keys, status.alias("cover"))
    )
    return (
        usage.join(daily_status, account_day_keys)
        .groupBy(
            "account_id", truncate_to_period("day", "month").alias("month"), "cover"
        )
        .agg(
            F.sum("events").alias("events"),
            count_distinct("user_id").alias("active_users"),
            count_distinct_days_in_month("day").alias("active_days"),
        )
    )
