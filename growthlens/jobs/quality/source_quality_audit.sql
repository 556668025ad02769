-- The rows of each main input that break each rule.
WITH counts AS (
    SELECT
        'user_events' AS source_table,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_events)) AS repeated_row,
        count(*) FILTER (user_id IS NULL OR event_time IS NULL) AS missing_value,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM app_users))
            AS unknown_reference
    FROM user_events
    UNION ALL BY NAME
    SELECT
        'subscriptions' AS source_table,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS repeated_row,
        count(*) FILTER (account_id IS NULL OR start_date IS NULL) AS missing_value,
        count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM accounts))
            AS unknown_reference,
        count(*) FILTER (end_date < start_date) AS reversed_interval
    FROM subscriptions
    UNION ALL BY NAME
    SELECT
        'payments' AS source_table,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_row,
        count(*) FILTER (merchant_id IS NULL OR created_at IS NULL) AS missing_value,
        count(merchant_id) FILTER (merchant_id NOT IN (SELECT merchant_id FROM merchants))
            AS unknown_reference
    FROM payments
    UNION ALL BY NAME
    SELECT
        'payment_events' AS source_table,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_events)) AS repeated_row,
        count(*) FILTER (transaction_id IS NULL OR event_time IS NULL) AS missing_value,
        count(transaction_id) FILTER (transaction_id NOT IN (SELECT transaction_id FROM payments))
            AS unknown_reference
    FROM payment_events
)
SELECT source_table, rule, total_rows, failed_rows
FROM counts
UNPIVOT (
    failed_rows FOR rule IN (repeated_row, missing_value, unknown_reference, reversed_interval)
)
