-- Per first-seen week, the users active in exactly the first, second and third week after it.
WITH seen AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS monday
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
members AS (SELECT min(monday) AS signup_week, list(monday) AS weeks FROM seen GROUP BY user_id)
SELECT
    signup_week,
    count(*) AS total_users,
    count(*) FILTER (list_contains(weeks, signup_week + 7)) AS retained_week_1,
    count(*) FILTER (list_contains(weeks, signup_week + 14)) AS retained_week_2,
    count(*) FILTER (list_contains(weeks, signup_week + 21)) AS retained_week_3,
    retained_week_1 / total_users AS pct_retained_week_1,
    retained_week_2 / total_users AS pct_retained_week_2,
    retained_week_3 / total_users AS pct_retained_week_3
FROM members
GROUP BY signup_week
