-- Each purchase cohort's revenue so far per member, rounded half away from zero to cents.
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
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort),
grid AS (SELECT cohort, unnest(range(max(age) + 1)) AS reached FROM aged GROUP BY cohort),
earned AS (
    SELECT cohort, reached, sum(cents) FILTER (age <= reached) AS cents
    FROM grid
    JOIN aged USING (cohort)
    GROUP BY cohort, reached
)
SELECT
    cohort AS cohort_month,
    reached AS months_since_signup,
    sign(cents) * ((2 * abs(cents) + cohort_size) // (2 * cohort_size)) / 100 AS cumulative_ltv
FROM earned
JOIN sizes USING (cohort)
