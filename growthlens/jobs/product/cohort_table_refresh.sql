-- Monthly retention of all first-seen cohorts, as one computation over every load.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
members AS (SELECT user_id, min(month) AS cohort_month FROM seen GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month) AS month_number,
    cohort_size,
    count(*) AS retained_users,
    retained_users / cohort_size AS retention_rate
FROM seen
JOIN members USING (user_id)
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
