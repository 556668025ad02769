-- The Kaplan-Meier curve of term length per plan, as known on 30 June 2026.
WITH lengths AS (
    SELECT
        plan_name,
        end_date <= DATE '2026-06-30' AS has_ended,
        date_diff(
            'month',
            date_trunc('month', start_date),
            date_trunc('month', if(has_ended, end_date, DATE '2026-06-30'))
        ) AS months
    FROM subscriptions
    WHERE start_date <= DATE '2026-06-30' AND coalesce(end_date >= start_date, true)
),
lived AS (SELECT *, unnest(range(months + 1)) AS age FROM lengths),
ages AS (
    SELECT
        plan_name,
        age,
        count(*) AS at_risk,
        count(*) FILTER (has_ended AND months = age) AS ended
    FROM lived
    GROUP BY plan_name, age
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_name ORDER BY age) AS survival
FROM ages
