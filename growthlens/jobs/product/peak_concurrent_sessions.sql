-- The sessions open at each instant at which one starts or is carried into a new day.
WITH paused AS (
    SELECT
        *,
        coalesce(event_time > lag(event_time) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time)
),
sessions AS (
    SELECT min(event_time) AS began, max(event_time) AS ended
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS n FROM paused)
    GROUP BY user_id, n
),
days AS (
    SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight
    FROM sessions
),
instants AS (
    SELECT
        midnight,
        instant,
        count(*) AS open_sessions,
        count(*) FILTER (instant BETWEEN began AND ended) AS at_once
    FROM (SELECT DISTINCT midnight, greatest(began, midnight) AS instant FROM days)
    JOIN days USING (midnight)
    GROUP BY ALL
)
SELECT midnight::DATE AS day, open_sessions, at_once AS peak_sessions, instant AS peak_time
FROM instants
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY at_once DESC, instant) = 1
