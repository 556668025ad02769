-- Mean session size on either side of each sharer's first sharing session.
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
sized AS (SELECT user_id, session_id, count(event_type) AS size FROM tagged GROUP BY ALL),
sharers AS (
    SELECT user_id, min(session_id) AS turning_point
    FROM tagged
    WHERE event_type = 'file_shared'
    GROUP BY user_id
)
SELECT
    user_id,
    avg(size) FILTER (session_id < turning_point) AS avg_events_before,
    avg(size) FILTER (session_id > turning_point) AS avg_events_after
FROM sized
JOIN sharers USING (user_id)
GROUP BY user_id
