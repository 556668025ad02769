-- Payments without an authorization in the 30 minutes from their creation.
SELECT DISTINCT p.transaction_id, merchant_id, created_at
FROM payments AS p
ANTI JOIN payment_events AS e
    ON e.transaction_id = p.transaction_id
    AND event_type = 'authorized'
    AND event_time BETWEEN created_at AND created_at + INTERVAL 30 MINUTE
WHERE created_at IS NOT NULL
