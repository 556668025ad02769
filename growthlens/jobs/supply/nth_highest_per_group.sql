-- Suppliers whose spend exactly one distinct total of the plant and month exceeds.
WITH totals AS (
    SELECT plant, date_trunc('month', order_date)::DATE AS month, supplier_id, sum(spend) AS total
    FROM supplier_orders
    WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
rivals AS (
    SELECT
        own.*,
        other.total AS other_total,
        other.total > own.total OR (other.total IS NOT NULL AND own.total IS NULL) AS is_beaten
    FROM totals AS own
    JOIN totals AS other ON other.plant IS NOT DISTINCT FROM own.plant AND other.month = own.month
)
SELECT plant, month, supplier_id, total::DOUBLE AS spend
FROM rivals
WHERE total IS NOT NULL
GROUP BY plant, month, supplier_id, total
HAVING count(DISTINCT other_total) FILTER (is_beaten) = 1
