-- Each month's change in month-end MRR, by the kind of change in each account.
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
carried AS (SELECT account_id, last_day(month) + 1 AS month, mrr FROM levels),
compared AS (
    SELECT
        month,
        ifnull(carried.mrr, 0) AS was,
        ifnull(levels.mrr, 0) AS now,
        month = min(month) OVER (PARTITION BY account_id) AS is_first
    FROM levels
    FULL JOIN carried USING (account_id, month)
)
SELECT
    month,
    ifnull(sum(was), 0)::DOUBLE AS opening_mrr,
    ifnull(sum(now) FILTER (is_first), 0)::DOUBLE AS new_mrr,
    ifnull(sum(now) FILTER (was = 0 AND NOT is_first), 0)::DOUBLE AS reactivated_mrr,
    ifnull(sum(now - was) FILTER (was > 0 AND now > was), 0)::DOUBLE AS expansion_mrr,
    ifnull(sum(was - now) FILTER (now > 0 AND now < was), 0)::DOUBLE AS contraction_mrr,
    ifnull(sum(was) FILTER (now = 0), 0)::DOUBLE AS churned_mrr,
    ifnull(sum(now), 0)::DOUBLE AS closing_mrr
FROM months
LEFT JOIN compared USING (month)
GROUP BY month
