-- Distinct contracts running, starting and ending in each month that has exchange rates.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE through >= start_date
),
months AS (SELECT DISTINCT date_trunc('month', rate_date)::DATE AS month FROM fx_rates)
SELECT
    month,
    count(DISTINCT subscription_id) AS active_contracts,
    count(DISTINCT subscription_id) FILTER (start_date >= month) AS new_contracts,
    count(DISTINCT subscription_id) FILTER (through <= last_day(month)) AS churned_contracts
FROM months
LEFT JOIN terms ON start_date <= last_day(month) AND through >= month
GROUP BY month
