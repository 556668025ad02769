-- Distinct users per calendar day, and the mean over that day and up to six before it.
WITH seen AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_date FROM seen
),
counted AS (
    SELECT event_date, (SELECT count(*) FROM seen WHERE day = event_date) AS users FROM calendar
)
SELECT today.event_date, today.users AS daily_active_users, avg(past.users) AS rolling_7d_avg_dau
FROM counted AS today
JOIN counted AS past ON today.event_date - past.event_date BETWEEN 0 AND 6
GROUP BY ALL
