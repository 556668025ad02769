-- Each merchant's authorized amount for every day from its first payment to its last.
WITH attempts AS (
    SELECT DISTINCT p.*
    FROM payments AS p
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL
),
grid AS (
    SELECT
        merchant_id,
        unnest(
            generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)
        )::DATE AS day
    FROM attempts
    GROUP BY merchant_id
),
series AS (
    SELECT grid.merchant_id, day, ifnull(sum(amount) FILTER (status = 'authorized'), 0) AS volume
    FROM grid
    LEFT JOIN attempts ON attempts.merchant_id = grid.merchant_id AND created_at::DATE = day
    GROUP BY grid.merchant_id, day
)
SELECT
    merchant_id,
    day,
    volume::DOUBLE AS authorized_amount,
    (volume - lag(volume) OVER in_time)::DOUBLE AS dod_change,
    avg(volume) OVER (in_time RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS rolling_7d_avg,
    sum(volume) OVER (PARTITION BY merchant_id, year(day) ORDER BY day)::DOUBLE AS ytd_amount
FROM series
WINDOW in_time AS (PARTITION BY merchant_id ORDER BY day)
