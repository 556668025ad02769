-- Each purchase cohort's revenue per age over that at age 0, rounded half away from zero.
WITH bought AS (
    SELECT
        customer_id,
        date_trunc('month', order_date)::DATE AS month,
        (ifnull(revenue, 0)::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
aged AS (
    SELECT *, date_diff('month', cohort, month) AS age FROM bought JOIN members USING (customer_id)
),
cells AS (SELECT cohort, age, sum(cents) AS now FROM aged GROUP BY cohort, age),
openings AS (SELECT cohort, now AS base FROM cells WHERE age = 0)
SELECT
    cohort AS cohort_month,
    age AS months_since_signup,
    now / 100 AS monthly_revenue,
    base / 100 AS month0_revenue,
    sign(now * base) * ((20000 * abs(now) + abs(base)) // nullif(2 * abs(base), 0)) / 1e4
        AS revenue_retention_rate
FROM cells
JOIN openings USING (cohort)
