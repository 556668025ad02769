-- Accounts and MRR in force per region and day, from the earliest start to the latest.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
placed AS (SELECT terms.*, region FROM terms LEFT JOIN accounts USING (account_id)),
grid AS (
    SELECT
        region,
        unnest((
            SELECT generate_series(min(start_date), max(start_date), INTERVAL 1 DAY) FROM terms
        ))::DATE AS day
    FROM (SELECT DISTINCT region FROM placed)
)
SELECT
    grid.region,
    day,
    count(DISTINCT account_id) AS active_accounts,
    ifnull(sum(placed.mrr), 0)::DOUBLE AS mrr
FROM grid
LEFT JOIN placed
    ON placed.region IS NOT DISTINCT FROM grid.region AND day BETWEEN start_date AND through
GROUP BY grid.region, day
