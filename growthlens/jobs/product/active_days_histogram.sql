-- Per month, the users with each number of active days, and the share with at least that many.
WITH user_months AS (
    SELECT date_trunc('month', event_time)::DATE AS month, count(DISTINCT event_time::DATE) AS days
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, month
)
SELECT
    month,
    active_days,
    count(*) FILTER (days = active_days) AS users,
    count(*) FILTER (days >= active_days) / count(*) AS share_at_least
FROM (SELECT DISTINCT month, days AS active_days FROM user_months)
JOIN user_months USING (month)
GROUP BY month, active_days
