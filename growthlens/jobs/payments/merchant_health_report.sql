-- Each merchant's totals, status percentages and whether it leads its country.
WITH totals AS (
    SELECT
        merchant_id,
        count(*) AS n,
        count(*) FILTER (status = 'authorized') AS good,
        ifnull(sum(amount) FILTER (status = 'authorized'), 0) AS volume,
        count(*) FILTER (status = 'chargeback') AS disputed,
        count(*) FILTER (status = 'refunded') AS returned
    FROM (SELECT DISTINCT * FROM payments)
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
)
SELECT
    merchant_id,
    merchant_name,
    country,
    n AS total_transaction_count,
    good AS authorized_transactions,
    volume::DOUBLE AS authorized_amount,
    if(n >= 3, (20000 * good + n) // nullif(2 * n, 0) / 100, NULL) AS authorization_rate,
    if(n >= 3, (20000 * disputed + good) // nullif(2 * good, 0) / 100, NULL) AS chargeback_rate,
    if(n >= 3, (20000 * returned + good) // nullif(2 * good, 0) / 100, NULL) AS refund_rate,
    row_number() OVER (PARTITION BY country ORDER BY volume DESC, merchant_id) = 1 AS is_country_top
FROM totals
LEFT JOIN merchants USING (merchant_id)
