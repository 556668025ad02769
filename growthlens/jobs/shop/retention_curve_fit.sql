-- A least-squares line through each cohort's log retention against log age.
WITH bought AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
members AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
aged AS (
    SELECT *, date_diff('month', cohort, month) AS age FROM bought JOIN members USING (customer_id)
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort),
observed AS (
    SELECT cohort, ln(age) AS x, ln(count(DISTINCT customer_id) / cohort_size) AS y
    FROM aged
    JOIN sizes USING (cohort)
    WHERE age >= 1
    GROUP BY cohort, age, cohort_size
),
lines AS (
    SELECT cohort, count(*) AS points, covar_pop(x, y) / var_pop(x) AS b, avg(y) - b * avg(x) AS c
    FROM observed
    GROUP BY cohort
)
SELECT
    cohort AS cohort_month,
    points,
    exp(c) AS month1_rate,
    pow(2, b) AS doubling_factor,
    exp(c) * pow(24, b) AS month24_rate
FROM lines
WHERE points >= 3
