-- Users active in a month and in an earlier one, but not in the month before.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
histories AS (SELECT month, list(month) OVER (PARTITION BY user_id) AS months FROM seen)
SELECT month, count(*) AS resurrected_users
FROM histories
WHERE month > list_min(months) AND NOT list_contains(months, (month - INTERVAL 1 MONTH)::DATE)
GROUP BY month
