"""Streaming detection of user activation (onboarding completion)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    forall,
    isnotnull,
    when,
)

from growthlens.operators.activation import (
    FIRST_WEEK,
    OnboardingWindow,
    get_daily_first_actions,
)
from growthlens.sources.store import Table, TableStore, partition_by_id_block
from growthlens.streaming.upserts import merge


class ActivationTracker:
    """Maintains ``table``, with the first time each user performed each action during onboarding.

    Only users with at least one such action have a row. ``actions`` maps column names to event
    types. ``activated_at`` is the time by which the user had performed all of them.
    """

    def __init__(
        self,
        users_df: DataFrame,
        actions: Mapping[str, str],
        onboarding: OnboardingWindow = FIRST_WEEK,
    ):
        self.users = users_df
        self.actions = actions
        self.onboarding = onboarding
        time_fields = [f"{name} timestamp_ntz" for name in [*actions, "activated_at"]]
        schema = ", ".join(["user_id bigint", *time_fields])
        self.table = Table(
            "activation", schema, ("user_id",), partition_by_id_block("user_id")
        )

    def _earliest(self, df: DataFrame) -> DataFrame:
        first_times = array(*self.actions)
        return (
            df.groupBy("user_id")
            .agg(*[F.min(name).alias(name) for name in self.actions])
            .withColumn(
                "activated_at",
                when(forall(first_times, isnotnull), array_max(first_times)),
            )
        )

    def update(self, store: TableStore, events_df: DataFrame) -> None:
        """Merge a batch of events, keeping the earliest time per user and action."""
        # Staging gives Spark the batch size, so it can broadcast a small batch and not shuffle users.
        batch = store.stage(
            get_daily_first_actions(events_df, self.actions), self.table
        )
        signups_df = self.users.filter(batch.in_range).select("user_id", "signup_date")
        time_cols = map(col, self.actions)
        onboarding_times = [
            when(self.onboarding.holds(time_col), time_col) for time_col in time_cols
        ]
        actions_df = batch.rows.join(signups_df, "user_id").withColumns(
            dict(zip(self.actions, onboarding_times))
        )
        qualifying_df = actions_df.filter(coalesce(*self.actions).isNotNull())
        merge(store, self.table, self._earliest(qualifying_df), self._earliest)
