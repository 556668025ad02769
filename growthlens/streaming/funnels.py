"""Per-user funnel progress, computed from out-of-order events."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthlens.operators.funnels import (
    Funnel,
    get_step_events,
    undecided_steps,
    build_user_paths,
)
from growthlens.operators.quality import non_null
from growthlens.sources.store import Table, TableStore, partition_by_id_block
from growthlens.streaming.upserts import merge, upsert

_PENDING_STEPS = Table(
    "undecided_steps",
    "user_id bigint, step bigint, step_time timestamp_ntz",
    ("user_id", "step", "step_time"),
    partition_by_id_block("user_id"),
)


class FunnelTracker:
    """Maintains ``table``, with one row per user who entered the funnel and a timestamp per step.

    The path alone is not enough state: a late-arriving earlier step can qualify an event that
    didn't count on arrival. Events that may still qualify are kept in a separate state table.
    """

    def __init__(self, funnel: Funnel, columns: Sequence[str]):
        self.funnel = funnel
        self.columns = dict(zip(funnel.numbers, columns, strict=True))
        schema = ", ".join(
            ["user_id bigint", *[f"{name} timestamp_ntz" for name in columns]]
        )
        self.table = Table(
            "funnel_progress", schema, ("user_id",), partition_by_id_block("user_id")
        )

    def update(self, store: TableStore, events_df: DataFrame) -> None:
        """Recompute and upsert the paths of users with a funnel step in this batch."""
        prune_steps = partial(undecided_steps, funnel=self.funnel)
        changes = merge(
            store,
            _PENDING_STEPS,
            get_step_events(events_df, self.funnel),
            prune_steps,
            by=["user_id"],
        )
        time_cols = [
            col(f"time_{step}").alias(name) for step, name in self.columns.items()
        ]
        paths_df = non_null(build_user_paths(changes.after, self.funnel), "time_1")
        upsert(store, self.table, paths_df.select("user_id", *time_cols))
