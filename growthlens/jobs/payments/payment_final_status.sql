-- Each transaction's latest notice; an authorization wins a tie.
SELECT
    transaction_id,
    event_time AS final_time,
    event_type IS NOT DISTINCT FROM 'authorized' AS is_authorized
FROM payment_events
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY final_time DESC, is_authorized DESC
) = 1
