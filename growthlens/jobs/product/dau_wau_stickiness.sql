-- Mean users per active day over mean users per active week, for the first half of 2025.
WITH seen AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
seen_weekly AS (SELECT DISTINCT user_id, date_trunc('week', day) AS monday FROM seen),
means AS (
    SELECT
        reported::DATE AS month,
        (SELECT count(*) / nullif(count(DISTINCT day), 0)
         FROM seen WHERE date_trunc('month', day) = reported) AS dau,
        (SELECT count(*) / nullif(count(DISTINCT monday), 0)
         FROM seen_weekly WHERE date_trunc('month', monday) = reported) AS wau
    FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months(reported)
)
SELECT *, dau / wau AS stickiness FROM means
