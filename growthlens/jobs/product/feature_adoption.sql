-- Per month and event type, its users, those new to it, and their share of all active users.
WITH used AS (
    SELECT
        user_id,
        event_type,
        date_trunc('month', event_time)::DATE AS month,
        min(event_time) OVER (PARTITION BY user_id, event_type) AS first_time
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
actives AS (SELECT month, count(DISTINCT user_id) AS active FROM used GROUP BY month)
SELECT
    month,
    event_type,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (first_time >= month) AS first_time_users,
    users / active AS adoption
FROM used
JOIN actives USING (month)
GROUP BY month, event_type, active
