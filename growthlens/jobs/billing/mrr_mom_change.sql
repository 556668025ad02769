-- Open-ended MRR per region and start month, against the region's latest earlier month.
WITH vintages AS (
    SELECT region, date_trunc('month', start_date)::DATE AS month, sum(mrr) AS amount
    FROM subscriptions
    JOIN accounts USING (account_id)
    WHERE start_date IS NOT NULL AND end_date IS NULL
    GROUP BY ALL
),
compared AS (
    SELECT v.*, first(earlier.amount ORDER BY earlier.month DESC) AS previous
    FROM vintages AS v
    LEFT JOIN vintages AS earlier
        ON earlier.region IS NOT DISTINCT FROM v.region AND earlier.month < v.month
    GROUP BY ALL
)
SELECT
    region,
    month,
    amount::DOUBLE AS total_active_mrr,
    previous::DOUBLE AS previous_mrr,
    (amount - previous)::DOUBLE AS mom_change
FROM compared
