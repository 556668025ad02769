-- Per first-purchase month, the days from customers' first purchase date to their second.
WITH buyers AS (
    SELECT list_sort(list(DISTINCT order_date)) AS days
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT
    date_trunc('month', days[1])::DATE AS cohort_month,
    count(*) AS cohort_size,
    count(days[2]) AS repeat_customers,
    quantile_cont(days[2] - days[1], 0.5) AS median_days,
    quantile_cont(days[2] - days[1], 0.9) AS p90_days
FROM buyers
GROUP BY cohort_month
