-- Accounts covered in the month before and not in this one.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)),
        max(greatest(start_date, last_day(end_date) + 1)),
        INTERVAL 1 MONTH
    ))::DATE AS month
    FROM terms
),
cover AS (
    SELECT month, bool_or(through >= month) AS now, bool_or(start_date < month) AS earlier
    FROM months
    LEFT JOIN terms ON start_date <= last_day(month) AND through >= (month - INTERVAL 1 MONTH)::DATE
    GROUP BY month, account_id
)
SELECT
    month,
    count(*) FILTER (now) AS active_customers,
    count(*) FILTER (earlier AND NOT now) AS churned_customers,
    churned_customers / nullif(count(*) FILTER (earlier), 0) AS churn_rate
FROM cover
GROUP BY month
