-- Monthly retention of users first seen in the first quarter of 2025, through June.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
members AS (
    SELECT min(month) AS cohort_month, list(month) AS active_months FROM seen GROUP BY user_id
)
SELECT
    cohort_month,
    month_number,
    count(*) AS cohort_size,
    count(*) FILTER (
        list_contains(active_months, (cohort_month + to_months(month_number::INT))::DATE)
    ) AS retained_users,
    retained_users / cohort_size AS retention_rate
FROM members
JOIN range(6) AS ages(month_number)
    ON month_number <= date_diff('month', cohort_month, DATE '2025-06-01')
WHERE cohort_month BETWEEN DATE '2025-01-01' AND DATE '2025-03-01'
GROUP BY cohort_month, month_number
