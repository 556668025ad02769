-- Distinct gateway notices by outcome, in windows of 24 hours that start every six.
WITH windowed AS (
    SELECT
        event_type,
        time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM payment_events)
    WHERE event_time IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS notices,
    count(*) FILTER (event_type = 'authorized') AS authorized,
    count(*) FILTER (event_type = 'failed') AS failed,
    failed / nullif(authorized + failed, 0) AS failure_rate
FROM windowed
GROUP BY window_start
