-- Monthly retention per signup month, split by creating a file in the first week.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
first_weeks AS (
    SELECT
        user_id,
        date_trunc('month', signup_date)::DATE AS signup_month,
        list(event_type) FILTER (event_time BETWEEN signup_date AND signup_date + 7) AS actions
    FROM app_users
    LEFT JOIN user_events USING (user_id)
    WHERE signup_date IS NOT NULL
    GROUP BY user_id, signup_date
),
member_months AS (
    SELECT
        user_id,
        signup_month,
        coalesce(list_contains(actions, 'file_created'), false) AS activated,
        unnest(
            generate_series(signup_month, (SELECT max(month) FROM seen), INTERVAL 1 MONTH)
        )::DATE AS month
    FROM first_weeks
)
SELECT
    signup_month,
    activated,
    date_diff('month', signup_month, m.month) AS month_number,
    count(*) AS cohort_size,
    count(seen.user_id) AS retained_users,
    retained_users / cohort_size AS retention_rate
FROM member_months AS m
LEFT JOIN seen ON seen.user_id = m.user_id AND seen.month = m.month
GROUP BY signup_month, activated, m.month
