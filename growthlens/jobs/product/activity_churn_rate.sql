-- Each month's active users who are absent in the month after.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
histories AS (SELECT month, list(month) OVER (PARTITION BY user_id) AS months FROM seen)
SELECT
    month,
    count(*) AS active_users,
    count(*) FILTER (NOT list_contains(months, last_day(month) + 1)) AS churned_users,
    churned_users / active_users AS churn_rate
FROM histories
GROUP BY month
