-- Runs of at least two consecutive days with a reading of 0.
WITH sold_out AS (
    SELECT sku, inventory_date AS day
    FROM inventory
    WHERE sku IS NOT NULL AND inventory_date IS NOT NULL AND inventory_qty = 0
),
openings AS (SELECT sku, day FROM sold_out EXCEPT SELECT sku, day + 1 FROM sold_out),
closings AS (SELECT sku, day FROM sold_out EXCEPT SELECT sku, day - 1 FROM sold_out)
SELECT c.sku, max(o.day) AS start_date, c.day AS end_date, c.day - max(o.day) + 1 AS days
FROM closings AS c
JOIN openings AS o ON c.sku = o.sku AND c.day >= o.day
GROUP BY c.sku, c.day
HAVING days >= 2
