-- Distinct accounts with a term running, starting and ending, January to May 2026.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
months AS (
    SELECT unnest(range(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
)
SELECT
    month,
    count(DISTINCT account_id) AS active_customers,
    count(DISTINCT account_id) FILTER (start_date >= month) AS new_customers,
    count(DISTINCT account_id) FILTER (through <= last_day(month)) AS churned_customers,
    new_customers - churned_customers AS net_change
FROM months
LEFT JOIN terms ON start_date <= last_day(month) AND through >= month
GROUP BY month
