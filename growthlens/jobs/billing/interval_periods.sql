-- Each term once per month that it touches, up to the latest start.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE through >= start_date
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM terms
)
SELECT
    subscription_id,
    account_id,
    mrr::DOUBLE AS mrr,
    start_date,
    end_date,
    month AS period,
    date_diff('month', date_trunc('month', start_date), month) AS age
FROM terms
JOIN months ON start_date <= last_day(month) AND through >= month
