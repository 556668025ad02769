-- Payments without a rate for their day, valued at the latest rate before it.
WITH quoted AS (
    SELECT p.*, max(rate_date) AS quoted_on, arg_max(rate_to_eur, rate_date) AS rate
    FROM payments AS p
    LEFT JOIN fx_rates AS fx
        ON fx.currency = p.currency AND rate_date <= created_at::DATE
    WHERE amount IS NOT NULL AND p.currency IS DISTINCT FROM 'EUR'
    GROUP BY ALL
)
SELECT
    date_trunc('month', created_at)::DATE AS month,
    currency,
    count(*) AS payments,
    sum(quoted.amount)::DOUBLE AS amount,
    count(rate) AS estimated_payments,
    ifnull(sum(quoted.amount::DECIMAL(26, 2) * rate), 0)::DOUBLE AS estimated_eur,
    max(created_at::DATE - quoted_on) AS max_rate_age_days
FROM quoted
WHERE ifnull(quoted_on < created_at::DATE, true)
GROUP BY month, currency
