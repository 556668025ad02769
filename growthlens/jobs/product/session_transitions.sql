-- Pairs of event types that follow each other within 30 minutes for the same user.
WITH pairs AS (
    SELECT lag(event_type) OVER in_time AS from_event, event_type AS to_event
    FROM (SELECT DISTINCT * FROM user_events)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time, event_id)
    QUALIFY event_time <= lag(event_time) OVER in_time + INTERVAL 30 MINUTE
)
SELECT
    from_event,
    to_event,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM pairs
GROUP BY from_event, to_event
