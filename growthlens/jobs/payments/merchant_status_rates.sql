-- Status percentages, rounded half up, of the merchants with at least three payments.
WITH totals AS (
    SELECT
        merchant_id,
        count(*) AS n,
        count(*) FILTER (status = 'authorized') AS good,
        count(*) FILTER (status = 'chargeback') AS disputed,
        count(*) FILTER (status = 'refunded') AS returned
    FROM (SELECT DISTINCT * FROM payments)
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
)
SELECT
    merchant_id,
    n AS total_transaction_count,
    (20000 * good + n) // nullif(2 * n, 0) / 100 AS authorization_rate,
    (20000 * disputed + good) // nullif(2 * good, 0) / 100 AS chargeback_rate,
    (20000 * returned + good) // nullif(2 * good, 0) / 100 AS refund_rate
FROM totals
WHERE n >= 3
