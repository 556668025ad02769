"""Session metrics. A session ends after more than 30 minutes of inactivity.

Events are not deduplicated unless noted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from growthlens.functions.clock import minutes_between
from growthlens.jobs.product.events import FILE_SHARED
from growthlens.jobs.report import format_report
from growthlens.operators import sessions
from growthlens.operators.sketches import approx_quantiles
from growthlens.sources.outputs import new_run_folder, write_table
from growthlens.sources.tables import read_table


def _event_count_conditions() -> dict[str, Column]:
    event_type = col("event_type")
    return {"total_events": event_type.isNotNull(), "shares": event_type == FILE_SHARED}


def _has_share_event() -> Column:
    return col("shares") > 0


def _load_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(
        read_table(spark, data_dir, "user_events"), counts=_event_count_conditions()
    )


def _build_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "user_events")
    metrics = sessions.session_metrics(
        events, distinct_of="file_id", counts=_event_count_conditions()
    )
    return format_report(
        metrics, session_id="session_number", distinct_values="distinct_files"
    )


def _compute_sharing_rate(session_counts: DataFrame) -> DataFrame:
    sharing_rate = sessions.session_share(session_counts, _has_share_event())
    return format_report(sharing_rate, marked_sessions="sharing_sessions")


def session_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a per-user session number to each event, as input for session-level analysis.

    Sessions are numbered from 1 in event-time order, regardless of arrival order.
    """
    events = read_table(spark, data_dir, "user_events")
    return sessions.sessionize(
        events.select("event_id", "user_id", "event_time", "event_type")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and event count of each session.

    A session can span multiple days. A single-event session has equal start and end times.
    """
    return sessions.session_summary(read_table(spark, data_dir, "user_events"))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, event count and distinct file count of each session.

    Helps distinguish focused work on a few files from browsing. Events with a null type are
    excluded from the event count but still extend the session.
    """
    return _build_session_report(spark, data_dir).drop("shares")


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's average session duration in minutes."""
    return sessions.avg_session_duration(session_summary(spark, data_dir))


def session_share_with_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of all sessions in which a file was shared.

    Always returns one row, for use as a top-level collaboration KPI.
    """
    return _compute_sharing_rate(_load_session_counts(spark, data_dir))


def sessions_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average events per session before and after the first share, for users who shared."""
    session_counts = _load_session_counts(spark, data_dir)
    return sessions.compare_engagement_before_after(
        sessions.user_engagement(session_counts, _has_share_event(), "total_events")
    )


def file_engagement_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Summarize sessions per user, including events per session before and after the first share.

    The summary also includes session count and average duration. Writes the ``sessions`` table and
    derives ``sharing_rate``, ``user_engagement`` and ``before_after_sharing`` from it. The last of
    these covers only users who shared a file.
    """
    output_path = out_dir or new_run_folder(spark, "file_engagement_report")
    stored_sessions = write_table(
        _build_session_report(spark, data_dir), f"{output_path}/sessions"
    )
    write_table(_compute_sharing_rate(stored_sessions), f"{output_path}/sharing_rate")
    user_engagement = sessions.user_engagement(
        stored_sessions, _has_share_event(), "total_events"
    )
    stored_engagement = write_table(user_engagement, f"{output_path}/user_engagement")
    write_table(
        sessions.compare_engagement_before_after(stored_engagement),
        f"{output_path}/before_after_sharing",
    )
    return format_report(stored_engagement, marked_sessions="sharing_sessions")


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between event types within sessions, deduplicating by ``event_id``."""
    events = read_table(spark, data_dir, "user_events")
    return sessions.transitions(events, kind="event_type", key="event_id")


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's peak session concurrency and when it occurred, for capacity planning."""
    return sessions.daily_concurrency(session_summary(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per month.

    Unlike the mean, these quantiles are robust to a few very long sessions. Each estimate is the
    duration of an actual session that started in that month.
    """
    durations = session_summary(spark, data_dir).select(
        trunc("session_start", "month").alias("month"),
        minutes_between("session_start", "session_end").alias("minutes"),
    )
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    return format_report(
        approx_quantiles(durations, ["month"], "minutes", quantiles), count="sessions"
    )
