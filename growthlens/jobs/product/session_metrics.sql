-- Each session's extent, duration, typed events and distinct files.
WITH paused AS (
    SELECT
        *,
        coalesce(event_time > lag(event_time) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time)
),
tagged AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time)::BIGINT AS session_id
    FROM paused
)
SELECT
    user_id,
    session_id AS session_number,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    date_diff('microsecond', min(event_time), max(event_time)) / 60e6 AS duration_minutes,
    count(event_type) AS total_events,
    count(DISTINCT file_id) AS distinct_files
FROM tagged
GROUP BY user_id, session_id
