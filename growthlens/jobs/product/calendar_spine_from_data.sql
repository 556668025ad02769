-- Every day and month from the earliest event to the latest.
WITH days AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))
        AS day
    FROM user_events
)
SELECT 'day' AS grain, day::DATE AS period FROM days
UNION
SELECT 'month', date_trunc('month', day)::DATE FROM days
