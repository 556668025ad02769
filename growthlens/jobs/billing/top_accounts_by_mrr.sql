-- The two accounts with most open-ended MRR in each region.
SELECT region, account_id, sum(mrr)::DOUBLE AS acct_mrr
FROM subscriptions
JOIN accounts USING (account_id)
WHERE end_date IS NULL
GROUP BY region, account_id
QUALIFY row_number() OVER (PARTITION BY region ORDER BY sum(mrr) DESC NULLS LAST, account_id) <= 2
