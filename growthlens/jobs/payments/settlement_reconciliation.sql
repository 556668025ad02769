-- Transactions on which settlement and the gateway disagree, with the first issue that applies.
WITH outcomes AS (
    SELECT
        transaction_id,
        event_time AS final_time,
        event_type IS NOT DISTINCT FROM 'authorized' AS is_authorized
    FROM payment_events
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY final_time DESC, is_authorized DESC
    ) = 1
)
SELECT
    coalesce(p.transaction_id, o.transaction_id) AS transaction_id,
    CASE
        WHEN p.transaction_id IS NULL THEN 'no_payment'
        WHEN o.transaction_id IS NULL THEN 'no_events'
        WHEN status IS NULL OR status NOT IN ('authorized', 'refunded', 'chargeback', 'declined')
            THEN 'unknown_status'
        WHEN status = 'declined' AND is_authorized THEN 'declined_but_authorized'
        WHEN status <> 'declined' AND NOT is_authorized THEN 'settled_without_authorization'
    END AS issue,
    merchant_id,
    status,
    final_time
FROM (SELECT DISTINCT * FROM payments) AS p
FULL JOIN outcomes AS o ON p.transaction_id = o.transaction_id
WHERE issue IS NOT NULL
