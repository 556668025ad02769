-- Every merchant's authorized amount on the first six days of March 2024, against the day before.
WITH attempts AS (
    SELECT DISTINCT p.*
    FROM payments AS p
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL
),
grid AS (
    SELECT
        merchant_id,
        unnest(range(DATE '2024-03-01', DATE '2024-03-07', INTERVAL 1 DAY))::DATE AS day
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
    now.merchant_id,
    now.day,
    now.volume::DOUBLE AS authorized_amount,
    (now.volume - was.volume)::DOUBLE AS dod_change
FROM series AS now
LEFT JOIN series AS was ON was.merchant_id = now.merchant_id AND was.day = now.day - 1
