-- Each user's runs of consecutive active days.
WITH seen AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
openings AS (
    SELECT user_id, day FROM seen EXCEPT SELECT user_id, day + 1 FROM seen
),
closings AS (
    SELECT user_id, day FROM seen EXCEPT SELECT user_id, day - 1 FROM seen
),
runs AS (
    SELECT
        user_id,
        o.day AS began,
        min(c.day) FILTER (c.day >= o.day) - o.day + 1 AS days,
        o.day - max(c.day) FILTER (c.day < o.day) - 1 AS absence
    FROM openings AS o
    JOIN closings AS c USING (user_id)
    GROUP BY user_id, o.day
)
SELECT
    user_id,
    sum(days)::BIGINT AS active_days,
    count(*) AS streaks,
    max(days) AS longest_streak,
    first(began ORDER BY days DESC, began) AS longest_streak_start,
    max(absence) AS longest_absence
FROM runs
GROUP BY user_id
