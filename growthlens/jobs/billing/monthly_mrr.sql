-- Customers, subscriptions and MRR of the terms that touch each month, January to June 2025.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE through >= start_date
),
months AS (
    SELECT unnest(range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month
)
SELECT
    month,
    count(DISTINCT account_id) AS active_customers,
    count(DISTINCT subscription_id) AS active_subscriptions,
    ifnull(sum(terms.mrr), 0)::DOUBLE AS mrr
FROM months
LEFT JOIN terms ON start_date <= last_day(month) AND through >= month
GROUP BY month
