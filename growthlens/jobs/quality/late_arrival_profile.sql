-- The rows of both logs by the calendar days between their event time and their arrival.
WITH arrivals(source_table, days_late) AS (
    SELECT 'user_events', received_at::DATE - event_time::DATE FROM user_events
    UNION ALL
    SELECT 'payment_events', received_at::DATE - event_time::DATE FROM payment_events
)
SELECT DISTINCT
    source_table,
    days_late,
    count(*) OVER (PARTITION BY source_table, days_late) AS deliveries,
    cume_dist() OVER (PARTITION BY source_table ORDER BY days_late) AS share_arrived
FROM arrivals
WHERE days_late IS NOT NULL
