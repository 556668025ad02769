-- Each customer's active months, with their first one and the distance to it.
WITH bought AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
aged AS (
    SELECT *, date_diff('month', cohort, month) AS age FROM bought JOIN members USING (customer_id)
)
SELECT DISTINCT customer_id, cohort, month AS period, age FROM aged
