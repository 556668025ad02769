-- Every first-purchase month against every month from its own to that of the last purchase.
WITH bought AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT DISTINCT min(month) AS cohort FROM bought GROUP BY customer_id),
ages AS (
    SELECT
        cohort,
        unnest(range(date_diff('month', cohort, (SELECT max(month) FROM bought)) + 1)) AS age
    FROM cohorts
)
SELECT cohort, (cohort + to_months(age::INT))::DATE AS period, age FROM ages
