-- Each user's sessions, their mean length, and their size around the first share.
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
described AS (
    SELECT
        user_id,
        session_id,
        count(event_type) AS size,
        bool_or(event_type = 'file_shared') AS has_share,
        date_diff('microsecond', min(event_time), max(event_time)) / 60e6 AS minutes
    FROM tagged
    GROUP BY user_id, session_id
),
sharers AS (
    SELECT user_id, min(session_id) AS turning_point
    FROM tagged
    WHERE event_type = 'file_shared'
    GROUP BY user_id
)
SELECT
    user_id,
    count(*) AS sessions,
    count(*) FILTER (has_share) AS sharing_sessions,
    avg(minutes) AS avg_duration,
    avg(size) FILTER (session_id < turning_point) AS avg_events_before,
    avg(size) FILTER (session_id > turning_point) AS avg_events_after
FROM described
LEFT JOIN sharers USING (user_id)
GROUP BY user_id
