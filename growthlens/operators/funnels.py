"""Funnel analysis: how far users progress through a sequence of steps.

In sequential mode, a user's path is their earliest first step, then their earliest second step at
or after it, and so on. Other events may occur in between and there is no conversion window.

To limit skew, a high-volume user's events are never collected into one partition. Each time bucket
(``slot``) is first pruned to the few events that could be on the path, whichever step the user
needs next at the start of the bucket. Buckets are split further for users with bursts of events.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from growthlens.functions.clock import minutes_between, time_bucket
from growthlens.functions.periods import Grain, truncate_to_period
from growthlens.operators.quality import non_null
from growthlens.operators.ranking import median_rows
from growthlens.operators.runs import assign_run_ids
from growthlens.operators.sessions import SESSION_GAP, build_partial_sessions
from growthlens.plans.bursts import estimate_burst_splits, slot_split_index

_SLOT_WIDTH = timedelta(hours=1)


@dataclass(frozen=True)
class Funnel:
    """A funnel definition: the ordered event types and the event log columns to read.

    Consecutive steps may share a timestamp unless the funnel is ``strict``.
    """

    steps: Sequence[str]
    strict: bool = False
    entity: str = "user_id"
    time: str = "event_time"
    kind: str = "event_type"

    def __post_init__(self) -> None:
        if not self.steps or len(set(self.steps)) < len(self.steps):
            raise ValueError("a funnel needs one or more steps that all differ")

    @property
    def numbers(self) -> range:
        """The 1-based step numbers."""
        return range(1, len(self.steps) + 1)

    def earliest(self, step: int, after: str | None = None) -> Column:
        """Return an aggregate over ``get_step_events`` rows for the earliest time of a step.

        If ``after`` names a timestamp column, only events that follow it are considered.
        """
        step_time = col("step_time")
        condition = col("step") == step
        if after:
            condition &= (
                (step_time > col(after)) if self.strict else (step_time >= col(after))
            )
        return F.min(when(condition, step_time))

    def next_on_path(self, step: int) -> Column:
        """Return an aggregate for a step's time on the path, given the prior step's ``time_<n>``."""
        return self.earliest(step, f"time_{step - 1}" if step > 1 else None)


def get_step_events(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Filter to the funnel's events and return the user, ``step`` number and ``step_time``."""
    step = array_position(lit(list(funnel.steps)), col(funnel.kind))
    return (
        non_null(events, funnel.entity, funnel.time)
        .filter(col(funnel.kind).isin(*funnel.steps))
        .select(funnel.entity, step.alias("step"), col(funnel.time).alias("step_time"))
    )


def _bucket_step_events(
    steps: DataFrame, funnel: Funnel, width: timedelta = _SLOT_WIDTH
) -> DataFrame:
    """Deduplicate step events and add their time bucket (``slot``) and sub-bucket (``part``)."""
    burst_splits = estimate_burst_splits(steps, funnel.entity, "step_time", width)
    bucketed_steps = steps.distinct().withColumn(
        "slot", time_bucket("step_time", width)
    )
    return bucketed_steps.withColumn(
        "part", slot_split_index("step_time", width, burst_splits)
    )


def _select_candidate_steps(bucketed_steps: DataFrame, funnel: Funnel) -> DataFrame:
    """Keep step events that could be on a path: at most 1 + 2 + ... + N per user and sub-bucket.

    ``via_<a>_<b>`` is the time of step b for a user who needs step a on entering the sub-bucket.
    """
    bucket_window = Window.partitionBy(funnel.entity, "slot", "part")
    df = bucketed_steps
    is_candidate = lit(False)
    for offset in range(len(funnel.steps)):
        step_time_exprs = {}
        for entry_step, step in zip(funnel.numbers, funnel.numbers[offset:]):
            time_col = f"via_{entry_step}_{step}"
            previous_col = f"via_{entry_step}_{step - 1}"
            step_time_exprs[time_col] = funnel.earliest(
                step, previous_col if offset else None
            ).over(bucket_window)
            is_candidate |= (col("step") == step) & (col("step_time") == col(time_col))
        df = df.withColumns(step_time_exprs)
    return df.filter(is_candidate).select(*bucketed_steps.columns)


def _with_step_times(
    candidates: DataFrame, funnel: Funnel, by: Sequence[str], steps: Sequence[int]
) -> DataFrame:
    """Add ``time_<n>`` for each of the given leading steps, computed per ``by`` group."""
    group_window = Window.partitionBy(*by)
    for step in steps:
        candidates = candidates.withColumn(
            f"time_{step}", funnel.next_on_path(step).over(group_window)
        )
    return candidates


def _aggregate_paths(
    candidates: DataFrame, funnel: Funnel, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group, with ``time_<n>`` for every step and any extra aggregates."""
    *leading_steps, final_step = funnel.numbers
    return (
        _with_step_times(candidates, funnel, by, leading_steps)
        .groupBy(*by, *[f"time_{step}" for step in leading_steps])
        .agg(funnel.next_on_path(final_step).alias(f"time_{final_step}"), *extra_aggs)
    )


def build_user_paths(steps: DataFrame, funnel: Funnel) -> DataFrame:
    """Return the time each user in ``get_step_events`` output reached each step, or null.

    ``time_<n>`` respects step order; ``first_<n>`` is the step's earliest time regardless of order.
    """
    first_time_aggs = [
        funnel.earliest(step).alias(f"first_{step}") for step in funnel.numbers
    ]
    candidates = _select_candidate_steps(_bucket_step_events(steps, funnel), funnel)
    return _aggregate_paths(candidates, funnel, [funnel.entity], *first_time_aggs)


def undecided_steps(steps: DataFrame, funnel: Funnel) -> DataFrame:
    """Drop step events that can never be on the path, even after late-arriving data.

    New events can only move a path's times earlier, so a step's events in buckets after the time
    it was reached can be pruned.
    """
    bucketed_steps = _bucket_step_events(steps, funnel)
    paths = _with_step_times(
        _select_candidate_steps(bucketed_steps, funnel),
        funnel,
        [funnel.entity],
        funnel.numbers,
    )
    reached_at = array(*[f"time_{step}" for step in funnel.numbers])[col("step") - 1]
    remaining_candidates = paths.filter(
        reached_at.isNull() | (col("step_time") <= reached_at)
    )
    join_keys = [funnel.entity, "slot", "part", "step"]
    return bucketed_steps.join(
        remaining_candidates.select(*join_keys), join_keys, "left_semi"
    ).select(*steps.columns)


def funnel_counts(
    events: DataFrame,
    funnel: Funnel,
    modes: Sequence[str] = ("unordered", "sequential"),
) -> DataFrame:
    """Count the distinct users who reached each step (``reached_<n>``), with one row per ``mode``.

    ``"unordered"`` counts each step independently, so a later step may have more users.
    """
    column_prefixes = {"unordered": "first", "sequential": "time"}
    if not modes or not set(modes) <= set(column_prefixes):
        raise ValueError(
            f"modes must be among {', '.join(column_prefixes)}, not {modes!r}"
        )
    steps = get_step_events(events, funnel)
    if "sequential" in modes:
        user_step_times = build_user_paths(steps, funnel)
    else:
        first_time_aggs = [
            funnel.earliest(step).alias(f"first_{step}") for step in funnel.numbers
        ]
        user_step_times = steps.groupBy(funnel.entity).agg(*first_time_aggs)
    mode_structs = [
        struct(
            lit(mode).alias("mode"),
            *[
                count(f"{column_prefixes[mode]}_{n}").alias(f"reached_{n}")
                for n in funnel.numbers
            ],
        )
        for mode in modes
    ]
    return user_step_times.agg(array(*mode_structs).alias("modes")).select(
        inline("modes")
    )


def conversion_times(
    events: DataFrame, users: DataFrame, funnel: Funnel, by: str
) -> DataFrame:
    """Compute the sequential funnel per group of ``users``, with exact median times between steps.

    Returns ``reached_<n>`` and, for steps after the first, ``median_minutes_<n>`` since the
    previous step. Users missing from ``users`` fall into the null group.
    """
    step_durations = [
        minutes_between(f"time_{max(step - 1, 1)}", f"time_{step}")
        for step in funnel.numbers
    ]
    reached_steps = (
        non_null(build_user_paths(get_step_events(events, funnel), funnel), "time_1")
        .join(users.select(funnel.entity, by), funnel.entity, "left")
        .select(
            funnel.entity,
            by,
            posexplode(array(*step_durations)).alias("steps_before", "minutes"),
        )
        .filter(col("minutes").isNotNull())
    )
    median_df = median_rows(
        reached_steps, [by, "steps_before"], ["minutes", funnel.entity]
    )
    count_aggs, median_aggs = [], []
    for step in funnel.numbers:
        is_current_step = col("steps_before") == step - 1
        user_count = when(is_current_step, col("group_size")).otherwise(0)
        count_aggs.append(F.max(user_count).alias(f"reached_{step}"))
        median_aggs.append(
            avg(when(is_current_step, col("minutes"))).alias(f"median_minutes_{step}")
        )
    return median_df.groupBy(by).agg(*count_aggs, *median_aggs[1:])


def session_funnel(
    events: DataFrame,
    funnel: Funnel,
    grain: Grain = "week",
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Count the ``sessions`` starting in each period and how many ``reached_<n>`` each step.

    Sessionization uses events of all types, and steps only count within the same session.
    """
    partial_sessions = build_partial_sessions(
        events, gap, entity=funnel.entity, time=funnel.time
    )
    candidates = _select_candidate_steps(
        _bucket_step_events(get_step_events(events, funnel), funnel, gap), funnel
    )
    session_steps = partial_sessions.join(candidates, [funnel.entity, "slot"], "left")
    sessionized_steps = assign_run_ids(
        session_steps,
        [funnel.entity],
        "session_start",
        "session_end",
        gap,
        "session_id",
    )
    session_start = F.min("session_start").alias("session_start")
    return (
        _aggregate_paths(
            sessionized_steps, funnel, [funnel.entity, "session_id"], session_start
        )
        .groupBy(truncate_to_period("session_start", grain).alias(grain))
        .agg(
            count("*").alias("sessions"),
            *[
                count(f"time_{step}").alias(f"reached_{step}")
                for step in funnel.numbers
            ],
        )
    )
