-- Customers in tenths by lifetime revenue, most valuable first.
WITH buyers AS (
    SELECT customer_id, count(*) AS orders, sum(ifnull(revenue, 0)) AS worth
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
),
ranked AS (
    SELECT
        *,
        1 + 10 * (row_number() OVER (ORDER BY worth DESC, customer_id) - 1) // count(*) OVER ()
            AS decile
    FROM buyers
)
SELECT
    decile,
    count(*) AS customers,
    sum(orders)::BIGINT AS purchases,
    sum(worth)::DOUBLE AS revenue,
    min(worth)::DOUBLE AS min_value,
    sum(sum(worth)) OVER (ORDER BY decile)::DOUBLE / nullif(sum(sum(worth)) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM ranked
GROUP BY decile
