-- Accounts covered on a month's first day and not on its last.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), max(greatest(start_date, end_date)), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM terms
),
cover AS (
    SELECT
        month,
        bool_or(month BETWEEN start_date AND through) AS on_first,
        bool_or(last_day(month) BETWEEN start_date AND through) AS on_last
    FROM months
    LEFT JOIN terms ON start_date <= last_day(month) AND through >= month
    GROUP BY month, account_id
)
SELECT
    month,
    count(*) FILTER (on_first) AS active_users,
    count(*) FILTER (on_first AND NOT on_last) AS churned_users,
    churned_users / nullif(active_users, 0) AS churn_rate
FROM cover
GROUP BY month
