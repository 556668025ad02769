-- The share of each purchase cohort that bought at each age, rounded half up.
WITH bought AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
aged AS (
    SELECT *, date_diff('month', cohort, month) AS age FROM bought JOIN members USING (customer_id)
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    age AS months_since_signup,
    count(DISTINCT customer_id) AS retained_customers,
    cohort_size,
    (20000 * retained_customers + cohort_size) // (2 * cohort_size) / 1e4 AS retention_rate
FROM aged
JOIN sizes USING (cohort)
GROUP BY cohort, age, cohort_size
