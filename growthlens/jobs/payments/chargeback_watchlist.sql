-- Runs of at least two months in which a merchant's chargebacks exceed 1% of its authorizations.
WITH excessive AS (
    SELECT
        merchant_id,
        date_trunc('month', created_at)::DATE AS month,
        count(*) FILTER (status = 'authorized') AS good,
        count(*) FILTER (status = 'chargeback') AS disputed
    FROM (SELECT DISTINCT * FROM payments)
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
    HAVING 100 * disputed > good
),
anchored AS (
    SELECT *, month - to_months(rank() OVER (PARTITION BY merchant_id ORDER BY month)::INT) AS run
    FROM excessive
)
SELECT
    merchant_id,
    min(month) AS first_month,
    max(month) AS last_month,
    count(*) AS months,
    sum(good)::BIGINT AS authorized_transactions,
    sum(disputed)::BIGINT AS chargebacks,
    (20000 * sum(disputed) + sum(good)) // nullif(2 * sum(good), 0) / 100 AS chargeback_rate
FROM anchored
GROUP BY merchant_id, run
HAVING months >= 2
