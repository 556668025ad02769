"""Daily active users and cohort retention, corrected when late events arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from growthlens.functions.numbers import safe_divide
from growthlens.operators.cohorts import aggregate_active_periods, assign_cohorts
from growthlens.sources.store import (
    Table,
    TableStore,
    partition_by_id_block,
    partition_by_month,
)
from growthlens.streaming.upserts import (
    ChangeSet,
    accumulate,
    insert_new,
    merge,
    replace_rows,
)

_USER_PERIOD_SCHEMA = "user_id bigint, period date"

USER_DAYS = Table(
    "user_days",
    _USER_PERIOD_SCHEMA,
    ("user_id", "period"),
    partition_by_month("period"),
)
FIRST_ACTIVE_DAYS = Table(
    "first_days", _USER_PERIOD_SCHEMA, ("user_id",), partition_by_id_block("user_id")
)
DAILY_USERS = Table(
    "daily_users",
    "event_date date, daily_active_users bigint, new_users bigint",
    ("event_date",),
)

USER_MONTHS = Table(
    "user_months",
    _USER_PERIOD_SCHEMA,
    ("user_id", "period"),
    partition_by_id_block("user_id"),
)
RETENTION = Table(
    "cohort_retention",
    "cohort_month date, month_number bigint, cohort_size bigint, retained_users bigint, "
    "retention_rate double",
    ("cohort_month", "month_number"),
)


def _earliest(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("user_id").agg(F.min("period").alias("period"))


def _count_users_per_day(user_days: DataFrame, count_col: str) -> DataFrame:
    return user_days.groupBy(col("period").alias("event_date")).agg(
        count("*").alias(count_col)
    )


def update_daily_users(store: TableStore, events: DataFrame) -> None:
    """Count a batch's new user-days, and backdate a user's first day if an earlier one arrives."""
    user_days = aggregate_active_periods(
        events, "day", entity="user_id", time="event_time"
    )
    inserted_df = insert_new(store, USER_DAYS, user_days)
    first_day_changes = merge(
        store, FIRST_ACTIVE_DAYS, _earliest(inserted_df), _earliest
    )

    active_deltas_df = _count_users_per_day(inserted_df, "daily_active_users")
    new_user_deltas_df = first_day_changes.net(
        lambda df: _count_users_per_day(df, "new_users"), DAILY_USERS.key
    )
    accumulate(
        store,
        DAILY_USERS,
        active_deltas_df.unionByName(new_user_deltas_df, allowMissingColumns=True),
    )


def _count_retained_users(user_months: DataFrame) -> DataFrame:
    return (
        assign_cohorts(user_months, "month", entity="user_id", time="period")
        .groupBy(col("cohort").alias("cohort_month"), col("age").alias("month_number"))
        .agg(count("*").alias("retained_users"))
    )


def update_cohort_retention(store: TableStore, events: DataFrame) -> None:
    """Insert a batch's new user-months and recompute retention for the affected users only.

    Each affected user's old counts are subtracted and the new ones added, which moves the user to
    an earlier cohort if needed. Rows whose count drops to zero are deleted.
    """
    user_months = aggregate_active_periods(
        events, "month", entity="user_id", time="event_time"
    )
    batch = store.stage(user_months, USER_MONTHS)
    existing_df = store.look_up(USER_MONTHS, batch, by=["user_id"])
    inserted_df = store.write(
        USER_MONTHS, batch.rows.join(existing_df, list(USER_MONTHS.key), "left_anti")
    )
    before_df = existing_df.join(inserted_df, "user_id", "left_semi")
    deltas_df = ChangeSet(before_df, before_df.unionByName(inserted_df)).net(
        _count_retained_users, RETENTION.key
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("month_number")
    retention_df = (
        deltas_df.unionByName(store.read(RETENTION).select(deltas_df.columns))
        .groupBy(*RETENTION.key)
        .agg(F.sum("retained_users").alias("retained_users"))
        .filter(col("retained_users") > 0)
        .withColumn("cohort_size", first("retained_users").over(cohort_window))
        .withColumn("retention_rate", safe_divide("retained_users", "cohort_size"))
    )
    replace_rows(store, RETENTION, store.read(RETENTION), retention_df)
