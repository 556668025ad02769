-- Per day with events, the distinct users and those seen for the first time.
WITH seen AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM seen GROUP BY user_id)
SELECT
    day AS event_date,
    count(*) AS daily_active_users,
    count(*) FILTER (day = first_day) AS new_users
FROM seen
JOIN firsts USING (user_id)
GROUP BY day
