-- Each day's lowest stock against that of the article's reading day before.
WITH days AS (
    SELECT sku, inventory_date AS day, min(inventory_qty) AS stock
    FROM inventory
    WHERE sku IS NOT NULL AND inventory_date IS NOT NULL AND inventory_qty >= 0
    GROUP BY ALL
),
steps AS (
    SELECT cur.*, cur.day - earlier.day AS length, earlier.stock AS opening
    FROM days AS cur
    ASOF LEFT JOIN days AS earlier ON cur.sku = earlier.sku AND cur.day > earlier.day
)
SELECT
    sku,
    ifnull(sum(opening - stock) FILTER (stock < opening), 0)::BIGINT AS consumed_units,
    ifnull(sum(stock - opening) FILTER (stock > opening), 0)::BIGINT AS restocked_units,
    ifnull(sum(length) FILTER (opening > 0), 0)::BIGINT AS days_in_stock,
    ifnull(sum(length) FILTER (opening = 0), 0)::BIGINT AS days_out_of_stock,
    arg_max(stock, day)::BIGINT AS latest_stock,
    consumed_units / nullif(days_in_stock, 0) AS daily_demand,
    latest_stock / nullif(daily_demand, 0) AS days_of_cover,
    daily_demand * days_out_of_stock AS lost_units
FROM steps
GROUP BY sku
