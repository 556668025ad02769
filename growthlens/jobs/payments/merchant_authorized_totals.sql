-- Each merchant's authorized payments and their amount.
WITH totals AS (
    SELECT
        merchant_id,
        count(*) FILTER (status = 'authorized') AS good,
        ifnull(sum(amount) FILTER (status = 'authorized'), 0) AS volume
    FROM (SELECT DISTINCT * FROM payments)
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
)
SELECT
    merchant_id,
    merchant_name,
    good AS authorized_transactions,
    volume::DOUBLE AS authorized_amount
FROM totals
LEFT JOIN merchants USING (merchant_id)
ORDER BY volume DESC, merchant_id
