"""Sessionization: split each user's events wherever inactivity exceeds ``gap``.

Inactivity of exactly ``gap`` continues the session. To avoid sorting all of a user's events, they
are pre-aggregated into time slots of width ``gap``, so events in one slot always share a session.
Sessions are then runs of slots, with at most 48 slots per user per day at the default gap.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    row_number,
    size,
    spark_partition_id,
    stack,
    struct,
    when,
    xxhash64,
)

from growthlens.functions.clock import (
    MICROS_PER_MINUTE,
    to_interval,
    micros_between,
    minutes_between,
    time_bucket,
)
from growthlens.functions.numbers import safe_divide
from growthlens.operators.calendar import explode_periods
from growthlens.operators.quality import non_null
from growthlens.operators.runs import merge_runs, assign_run_ids
from growthlens.plans.bursts import estimate_burst_splits, slot_split_index
from growthlens.plans.lineage import materialize
from growthlens.plans.tasks import spread

SESSION_GAP = timedelta(minutes=30)

# Time block width in ``session_metrics``, as a multiple of the gap. Most sessions fit in one block.
_GAPS_PER_BLOCK = 48


def build_partial_sessions(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    counts: Mapping[str, Column] | None = None,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Compute ``session_start``, ``session_end`` and ``event_count`` per user and time ``slot``.

    ``counts`` maps additional output column names to the event condition each one counts.
    """
    return (
        non_null(events, entity, time)
        .groupBy(entity, time_bucket(time, gap).alias("slot"))
        .agg(
            F.min(time).alias("session_start"),
            F.max(time).alias("session_end"),
            count("*").alias("event_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in (counts or {}).items()
            ],
        )
    )


def sessionize(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Add a ``session_id`` to every event, numbered from 1 per user."""
    partial_sessions = build_partial_sessions(events, gap, entity=entity, time=time)
    with_session_ids = assign_run_ids(
        partial_sessions, [entity], "session_start", "session_end", gap, "session_id"
    )
    session_lookup = with_session_ids.select(
        entity, col("slot").alias("_slot"), "session_id"
    )
    return (
        non_null(events, entity, time)
        .withColumn("_slot", time_bucket(time, gap))
        .join(session_lookup, [entity, "_slot"], "left")
        .select(*events.columns, "session_id")
    )


def session_summary(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    counts: Mapping[str, Column] | None = None,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Return one row per user and ``session_id``, with the ``build_partial_sessions`` metrics."""
    partial_sessions = build_partial_sessions(
        events, gap, counts, entity=entity, time=time
    )
    sum_cols = ["event_count", *(counts or {})]
    return merge_runs(
        partial_sessions,
        [entity],
        "session_start",
        "session_end",
        gap,
        sum_cols,
        "session_id",
    )


def session_metrics(
    events: DataFrame,
    distinct_of: str,
    gap: timedelta = SESSION_GAP,
    counts: Mapping[str, Column] | None = None,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Compute each session's start, end, ``duration_minutes``, ``counts`` and ``distinct_values``.

    The distinct count of ``distinct_of`` is not additive across slots, so events are shuffled once
    by user and time block, and sessions contained in a block are finalized there. Only partial
    sessions near a block boundary keep their value sets for merging. Prefer ``session_summary``
    when distinct counts are not needed.
    """
    count_conditions = dict(counts or {})
    block_width = _GAPS_PER_BLOCK * gap
    start = col("session_start")
    end = col("session_end")
    observation = Observation()
    # Salt users with bursts, spreading even duplicate rows. All their partial sessions need merging.
    num_salts = estimate_burst_splits(events, entity, time, block_width, observation)
    salt = pmod(xxhash64(time, spark_partition_id()), num_salts)
    salted_events = non_null(events, entity, time).select(
        entity,
        time_bucket(time, block_width).alias("_block"),
        salt.alias("_lane"),
        col(time).alias("_time"),
        col(distinct_of).alias("_value"),
        *[condition.alias(name) for name, condition in count_conditions.items()],
    )
    partition_keys = [entity, "_block", "_lane"]
    # Each task buffers its events twice: sorted by time, then by partial session to collect values.
    salted_events = spread(salted_events, partition_keys, observation.get["events"])
    inner_start, inner_end = (
        col("_block") + to_interval(offset) for offset in (gap, block_width - gap)
    )
    needs_merge = (num_salts > 1) | (start < inner_start) | (end >= inner_end)
    partial_sessions = materialize(
        assign_run_ids(salted_events, partition_keys, "_time", "_time", gap, "_piece")
        .groupBy(*partition_keys, "_piece")
        .agg(
            F.min("_time").alias("session_start"),
            F.max("_time").alias("session_end"),
            *[count_if(name).alias(name) for name in count_conditions],
            collect_set("_value").alias("_values"),
        )
        .withColumn("distinct_values", size("_values").cast("long"))
        .withColumn("_values", when(needs_merge, col("_values")))
        .drop("_block", "_piece")
    )
    merged = _merge_partial_sessions(
        non_null(partial_sessions, "_values"), gap, list(count_conditions), entity
    )
    sessions = (
        partial_sessions.filter(col("_values").isNull())
        .select(merged.columns)
        .union(merged)
    )
    session_id = row_number().over(Window.partitionBy(entity).orderBy(start))
    return sessions.select(
        entity,
        session_id.cast("long").alias("session_id"),
        start,
        end,
        minutes_between(start, end).alias("duration_minutes"),
        *count_conditions,
        "distinct_values",
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta, sum_cols: list[str], entity: str
) -> DataFrame:
    """Merge partial sessions into full ones, keeping value sets out of the per-user window."""
    join_keys = [entity, "_lane", "session_start"]
    session_keys = [entity, "_run"]
    intervals = partial_sessions.drop("_values", "distinct_values")
    runs = assign_run_ids(
        intervals, [entity], "session_start", "session_end", gap, "_run"
    )
    value_sets = partial_sessions.select(*join_keys, "_values")
    is_first_value = coalesce(col("_place") == 0, lit(True))
    return (
        runs.join(value_sets, join_keys)
        .select(*runs.columns, posexplode_outer("_values").alias("_place", "_value"))
        .groupBy(*session_keys)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(when(is_first_value, col(name))).alias(name) for name in sum_cols],
            count_distinct("_value").alias("distinct_values"),
        )
        .drop("_run")
    )


def session_share(sessions: DataFrame, condition: Column) -> DataFrame:
    """Return one row with ``sessions``, matching ``marked_sessions`` and ``session_share``."""
    counts = sessions.agg(
        count("*").alias("sessions"), count_if(condition).alias("marked_sessions")
    )
    return counts.withColumn(
        "session_share", safe_divide("marked_sessions", "sessions")
    )


def _mean_duration() -> Column:
    """Return an aggregate for mean session minutes, computed from an exact microsecond sum."""
    total_micros = F.sum(micros_between("session_start", "session_end"))
    return safe_divide(total_micros, count("*") * MICROS_PER_MINUTE).alias(
        "avg_duration"
    )


def avg_session_duration(sessions: DataFrame, *, entity: str = "user_id") -> DataFrame:
    """Return each user's ``avg_duration`` in minutes, including zero-length sessions."""
    return sessions.groupBy(entity).agg(_mean_duration())


def user_engagement(
    sessions: DataFrame, condition: Column, size_col: str, *, entity: str = "user_id"
) -> DataFrame:
    """Compute ``sessions``, ``marked_sessions``, ``avg_duration`` and before/after means per user.

    A session is marked if it matches ``condition``. ``avg_events_before`` and ``avg_events_after``
    average ``size_col`` over the sessions before and after the first marked one, which is excluded
    from both. Each is null if there are no such sessions.
    """
    start = col("session_start")
    cutoff = col("_first_marked")
    first_marked_start = F.min(when(condition, start)).over(Window.partitionBy(entity))
    return (
        sessions.withColumn("_first_marked", first_marked_start)
        .groupBy(entity)
        .agg(
            count("*").alias("sessions"),
            count_if(condition).alias("marked_sessions"),
            _mean_duration(),
            avg(when(start < cutoff, col(size_col))).alias("avg_events_before"),
            avg(when(start > cutoff, col(size_col))).alias("avg_events_after"),
        )
    )


def compare_engagement_before_after(
    engagement: DataFrame, *, entity: str = "user_id"
) -> DataFrame:
    """Select the before/after means from ``user_engagement`` for users with a marked session."""
    marked_users = engagement.filter(col("marked_sessions") > 0)
    return marked_users.select(entity, "avg_events_before", "avg_events_after")


def transitions(
    events: DataFrame,
    kind: str,
    key: str,
    gap: timedelta = SESSION_GAP,
    *,
    entity: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Count how often one event type directly follows another within a session.

    Returns ``from_event``, ``to_event``, the number of ``transitions`` and their ``share`` of all
    transitions out of ``from_event``. Events are deduplicated, and ``key`` breaks timestamp ties.
    Events are sorted within time slots; only each slot's first and last enter the per-user window.
    """
    current_event = struct(col(time).alias("time"), col(kind).alias("kind"))
    slot_window = Window.partitionBy(entity, "slot", "part").orderBy(time, key)
    user_window = Window.partitionBy(entity).orderBy(time, key)
    sequenced_events = (
        non_null(events, entity, time)
        .select(entity, time, key, kind)
        .distinct()
        .withColumn("slot", time_bucket(time, gap))
        .withColumn(
            "part",
            slot_split_index(
                time, gap, estimate_burst_splits(events, entity, time, gap)
            ),
        )
        .withColumns(
            {
                "previous": lag(current_event).over(slot_window),
                "next": lead(time).over(slot_window),
            }
        )
    )
    is_first_in_slot = col("previous").isNull()
    cross_slot_transitions = (
        sequenced_events.filter(is_first_in_slot | col("next").isNull())
        .withColumn(
            "previous", when(is_first_in_slot, lag(current_event).over(user_window))
        )
        .filter(col(time) <= col("previous.time") + to_interval(gap))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_event"))
    return (
        sequenced_events.filter(~is_first_in_slot)
        .unionByName(cross_slot_transitions)
        .groupBy(col("previous.kind").alias("from_event"), col(kind).alias("to_event"))
        .agg(count("*").alias("transitions"))
        .withColumn("share", safe_divide("transitions", total_outgoing))
    )


def daily_concurrency(sessions: DataFrame) -> DataFrame:
    """Return ``open_sessions``, peak concurrency and the earliest peak time for each ``day``.

    A session is open from its start through its end, inclusive. Start and end deltas are
    pre-aggregated by minute, so each daily window partition has at most 1,440 rows.
    """
    start = col("session_start")
    end = col("session_end")
    session_days = explode_periods(
        sessions, start.cast("date"), end.cast("date"), "day", "day"
    )
    clipped_start = greatest(
        start, col("day").cast(sessions.schema["session_start"].dataType)
    )
    exclusive_end = end + to_interval(timedelta(microseconds=1))
    deltas = session_days.select(
        "day", stack(lit(2), clipped_start, lit(1), exclusive_end, lit(-1))
    )
    minute_window = Window.partitionBy("day", "minute").orderBy("time")
    minute_stats = (
        deltas.toDF("day", "time", "change")
        .groupBy("day", "time")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
        .withColumn("minute", time_bucket("time", timedelta(minutes=1)))
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.max("rise").alias("rise"),
            min_by("time", struct(-col("rise"), "time")).alias("time"),
        )
    )
    open_at_minute_start = F.sum("change").over(
        Window.partitionBy("day").orderBy("minute")
    ) - col("change")
    return (
        minute_stats.withColumn("level", open_at_minute_start + col("rise"))
        .groupBy("day")
        .agg(
            F.sum("opened").alias("open_sessions"),
            F.max("level").alias("peak_sessions"),
            min_by("time", struct(-col("level"), "time")).alias("peak_time"),
        )
    )
