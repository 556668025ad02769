-- The MRR of terms without an end date, for every region that has accounts.
SELECT region, sum(mrr) FILTER (end_date IS NULL)::DOUBLE AS total_active_mrr
FROM accounts
LEFT JOIN subscriptions USING (account_id)
GROUP BY region
