-- Per signup month, the users who created and shared a file in their first week.
WITH first_weeks AS (
    SELECT
        user_id,
        date_trunc('month', signup_date)::DATE AS signup_month,
        list(event_type) FILTER (event_time BETWEEN signup_date AND signup_date + 7) AS actions
    FROM app_users
    LEFT JOIN user_events USING (user_id)
    WHERE signup_date IS NOT NULL
    GROUP BY user_id, signup_date
)
SELECT
    signup_month,
    count(*) AS signed_up_users,
    count(*) FILTER (list_has_all(actions, ['file_created', 'file_shared'])) AS activated_users,
    activated_users / signed_up_users AS activation_rate
FROM first_weeks
GROUP BY signup_month
