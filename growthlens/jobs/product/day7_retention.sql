-- Per signup date, the users with an event on days 1 to 7, and on days 0 to 7.
WITH visits AS (
    SELECT user_id, signup_date, date_diff('day', signup_date, event_time::DATE) AS day_number
    FROM app_users
    LEFT JOIN user_events USING (user_id)
    WHERE signup_date IS NOT NULL
)
SELECT
    signup_date,
    count(DISTINCT user_id) AS cohort_size,
    count(DISTINCT user_id) FILTER (day_number BETWEEN 1 AND 7) AS retained_users,
    retained_users / cohort_size AS retention_rate,
    count(DISTINCT user_id) FILTER (day_number BETWEEN 0 AND 7) AS retained_users_from_day0,
    retained_users_from_day0 / cohort_size AS retention_rate_from_day0
FROM visits
GROUP BY signup_date
