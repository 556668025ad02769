-- Each article's most recent reading.
WITH histories AS (
    SELECT
        sku,
        max(inventory_date) AS newest,
        list(inventory_qty::BIGINT ORDER BY inventory_date DESC, inventory_qty NULLS LAST)
            AS quantities
    FROM (SELECT DISTINCT * FROM inventory)
    WHERE sku IS NOT NULL AND inventory_date IS NOT NULL
    GROUP BY sku
)
SELECT sku, newest AS inventory_date, quantities[1] AS inventory_qty FROM histories
