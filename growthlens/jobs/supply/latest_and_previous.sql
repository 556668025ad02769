-- Each article's last two quantities.
WITH histories AS (
    SELECT
        sku,
        list(inventory_qty::BIGINT ORDER BY inventory_date DESC, inventory_qty NULLS LAST)
            AS quantities
    FROM (SELECT DISTINCT * FROM inventory)
    WHERE sku IS NOT NULL AND inventory_date IS NOT NULL
    GROUP BY sku
)
SELECT sku, quantities[1] AS latest_inventory, quantities[2] AS previous_inventory FROM histories
