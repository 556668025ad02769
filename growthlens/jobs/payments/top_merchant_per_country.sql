-- The merchant with the largest authorized amount in each country; the lower id wins a tie.
WITH totals AS (
    SELECT
        merchant_id,
        ifnull(sum(amount) FILTER (status = 'authorized'), 0) AS volume
    FROM (SELECT DISTINCT * FROM payments)
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
)
SELECT DISTINCT ON (country)
    merchant_id,
    country,
    volume::DOUBLE AS authorized_volume,
    1::BIGINT AS rnk
FROM totals
LEFT JOIN merchants USING (merchant_id)
ORDER BY country, volume DESC, merchant_id
