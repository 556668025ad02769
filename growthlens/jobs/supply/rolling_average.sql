-- The mean of all readings of an article's last seven calendar days, rounded half away from zero.
WITH ranges AS (
    SELECT days.sku, days.inventory_date, sum(inventory_qty) AS units, count(inventory_qty) AS n
    FROM (SELECT DISTINCT sku, inventory_date FROM inventory) AS days
    JOIN inventory AS past
        ON past.sku = days.sku
        AND past.inventory_date BETWEEN days.inventory_date - 6 AND days.inventory_date
    GROUP BY ALL
)
SELECT
    sku,
    inventory_date,
    sign(units) * ((200 * abs(units) + n) // nullif(2 * n, 0)) / 100 AS rolling_7d_avg
FROM ranges
