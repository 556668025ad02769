-- Distinct users of the 1, 7 and 28 days that end on each calendar day.
WITH seen AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM seen
)
SELECT
    event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day >= event_date - 6) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar
LEFT JOIN seen ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
