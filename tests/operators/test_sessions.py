from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from growthlens.operators import sessions
from growthlens.plans import tasks
from tests.support import assert_rows, at

EVENTS_SCHEMA = "user_id int, event_time timestamp_ntz, file string"
NOON = at("2026-01-01 12:00")


def after(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_new_session_starts_only_when_gap_is_exceeded(frame):
    times = [NOON, NOON, after(30), after(60) + timedelta(microseconds=1)]
    sessionized_df = sessions.sessionize(
        frame(EVENTS_SCHEMA, [(1, time, None) for time in times])
    )
    assert_rows(
        sessionized_df.select("event_time", "session_id"), zip(times, [1, 1, 1, 2])
    )


@pytest.mark.parametrize(
    "gap", [timedelta(seconds=1.5), timedelta(minutes=7), timedelta(days=2)]
)
def test_sessionize_matches_sequential_reference(frame, gap):
    choices = [timedelta(0), gap / 3, gap, gap + timedelta(microseconds=1), 2 * gap]
    deltas = Random(0).choices(choices, k=300)
    times = list(accumulate(deltas, initial=NOON))
    expected_ids = accumulate((delta > gap for delta in deltas), initial=1)
    sessionized_df = sessions.sessionize(
        frame(EVENTS_SCHEMA, [(1, time, None) for time in times]), gap
    )
    assert_rows(
        sessionized_df.select("event_time", "session_id"), zip(times, expected_ids)
    )


def test_file_is_counted_once_per_session_across_time_buckets(frame):
    events = [
        (1, after(25 * step), file)
        for step, file in enumerate(["a", "b", "a", None, "a"])
    ]
    metrics_df = sessions.session_metrics(
        frame(EVENTS_SCHEMA, [*events, (2, NOON, None)]), "file"
    )
    assert_rows(
        metrics_df, [(1, 1, NOON, after(100), 100.0, 2), (2, 1, NOON, NOON, 0.0, 0)]
    )


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_session_metrics_task_size_stays_bounded_as_input_grows(
    spark, frame, settings, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5000)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(2 * num_tasks)})
    events_df = frame(
        EVENTS_SCHEMA, [(user, NOON, "a") for user in range(5000 * num_tasks)]
    )
    # Each event is its own session and each task writes one file, so rows per file = rows per task.
    materialized_df = spark.read.parquet(
        *sessions.session_metrics(events_df, "file").inputFiles()
    )
    rows_per_file = [
        count
        for _, count in materialized_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 5000 * num_tasks
    assert max(rows_per_file) < 7500


def test_repartitioned_sessions_keep_duplicates_and_drop_null_keys(frame, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 20)
    overnight = [
        (after(710), "a"),
        (after(730), "a"),
        (after(730), "a"),
        (after(735), None),
    ]
    visits = [*overnight, (after(740), ""), (None, "b"), (NOON, None)]
    events_df = frame(
        EVENTS_SCHEMA,
        [(user, *visit) for user in (None, *range(300)) for visit in visits],
    )
    metrics_df = sessions.session_metrics(
        events_df, "file", counts={"on_a": col("file") == "a"}
    )
    expected = [(1, NOON, NOON, 0.0, 0, 0), (2, after(710), after(740), 30.0, 3, 2)]
    assert_rows(
        metrics_df, [(user, *session) for user in range(300) for session in expected]
    )


@pytest.mark.parametrize("events", [[], [(None, NOON, "a"), (1, None, "a")]])
def test_session_metrics_is_empty_without_valid_events(frame, events):
    assert_rows(sessions.session_metrics(frame(EVENTS_SCHEMA, events), "file"), [])


def test_before_after_comparison_excludes_first_flagged_session(frame):
    sessions_by_user = {
        1: ["xx", "xS", "S", "xxxx"],
        2: ["S", "x"],
        3: ["x", "S"],
        4: ["x"],
    }
    events = [
        (user, after(100 * session_index), event_type)
        for user, user_sessions in sessions_by_user.items()
        for session_index, event_types in enumerate(user_sessions)
        for event_type in event_types
    ]
    count_conditions = {"marks": col("file") == "S"}
    summary_df = sessions.session_summary(
        frame(EVENTS_SCHEMA, events), counts=count_conditions
    )
    engagement_df = sessions.user_engagement(
        summary_df, col("marks") > 0, "event_count"
    )
    assert_rows(
        sessions.compare_engagement_before_after(engagement_df),
        [(1, 2.0, 2.5), (2, None, 1.0), (3, 1.0, None)],
    )
    assert_rows(sessions.session_share(summary_df, col("marks") > 0), [(9, 4, 4 / 9)])


def test_supports_timezone_aware_timestamps_and_custom_column_names(frame):
    clicks_df = frame(
        "visitor string, seen timestamp_ntz", [("v", after(n)) for n in (0, 30, 61)]
    )
    tz_aware_df = clicks_df.withColumn("seen", col("seen").cast("timestamp"))
    summary_df = sessions.session_summary(tz_aware_df, entity="visitor", time="seen")
    assert_rows(
        sessions.avg_session_duration(summary_df, entity="visitor"), [("v", 15.0)]
    )
