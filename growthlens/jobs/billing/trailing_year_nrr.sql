-- Per segment and month, what the accounts that paid twelve months earlier pay now.
WITH paid AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND start_date IS NOT NULL AND mrr > 0
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM paid
),
levels AS (
    SELECT account_id, month, sum(mrr) AS mrr
    FROM paid
    JOIN months ON last_day(month) BETWEEN start_date AND through
    GROUP BY account_id, month
),
base AS (SELECT account_id, (month + INTERVAL 12 MONTH)::DATE AS month, mrr AS was FROM levels)
SELECT
    segment,
    month,
    count(*) AS base_accounts,
    sum(was)::DOUBLE AS base_mrr,
    sum(ifnull(mrr, 0))::DOUBLE AS current_mrr,
    current_mrr / base_mrr AS nrr,
    sum(least(was, ifnull(mrr, 0)))::DOUBLE / base_mrr AS grr
FROM base
JOIN months USING (month)
LEFT JOIN levels USING (account_id, month)
LEFT JOIN accounts USING (account_id)
GROUP BY segment, month
