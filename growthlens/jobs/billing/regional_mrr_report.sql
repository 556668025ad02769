-- Each region's open-ended MRR and its two largest accounts.
WITH paying AS (
    SELECT account_id, sum(mrr) AS amount, true AS is_subscribed
    FROM subscriptions
    WHERE end_date IS NULL
    GROUP BY account_id
),
regions AS (
    SELECT
        region,
        sum(amount) AS total,
        list({'id': account_id, 'mrr': amount::DOUBLE} ORDER BY amount DESC NULLS LAST, account_id)
            FILTER (is_subscribed) AS largest
    FROM accounts
    LEFT JOIN paying USING (account_id)
    GROUP BY region
)
SELECT
    region,
    total::DOUBLE AS total_active_mrr,
    largest[1].id AS first_account_id,
    largest[1].mrr AS first_account_mrr,
    largest[2].id AS second_account_id,
    largest[2].mrr AS second_account_mrr
FROM regions
