-- Distinct events per date of arrival: usable, unusable, and usable but over a day late.
WITH landed AS (
    SELECT DISTINCT *, user_id IS NOT NULL AND event_time IS NOT NULL AS usable FROM user_events
)
SELECT
    received_at::DATE AS received_date,
    count(*) FILTER (usable) AS accepted_events,
    count(*) FILTER (NOT usable) AS quarantined_events,
    count(*) FILTER (usable AND received_at > event_time + INTERVAL 24 HOUR) AS late_events
FROM landed
GROUP BY received_date
