-- Each month's active users, by when they were seen before.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
histories AS (SELECT month, list(month) OVER (PARTITION BY user_id) AS months FROM seen)
SELECT
    month,
    count(*) FILTER (month = list_min(months)) AS new_users,
    count(*) FILTER (list_contains(months, (month - INTERVAL 1 MONTH)::DATE)) AS returning_users,
    count(*) - new_users - returning_users AS resurrected_users
FROM histories
GROUP BY month
