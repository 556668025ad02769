-- Each user's mean session length in minutes.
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
),
sessions AS (
    SELECT user_id, date_diff('microsecond', min(event_time), max(event_time)) / 60e6 AS minutes
    FROM tagged
    GROUP BY user_id, session_id
)
SELECT user_id, avg(minutes) AS avg_duration FROM sessions GROUP BY user_id
