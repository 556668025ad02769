-- Failed payments that end authorized, per payment method and reason of the first failure.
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
),
failures AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, event_time AS failed_at, reason_code
    FROM payment_events
    WHERE event_type = 'failed' AND event_time IS NOT NULL
    ORDER BY transaction_id, event_time, reason_code NULLS LAST
)
SELECT
    payment_method,
    reason_code,
    count(*) AS failed_payments,
    count(*) FILTER (is_authorized) AS recovered_payments,
    recovered_payments / failed_payments AS recovery_rate,
    avg(date_diff('microsecond', failed_at, final_time) / 60e6) FILTER (is_authorized)
        AS avg_recovery_minutes
FROM (SELECT DISTINCT * FROM payments)
JOIN failures USING (transaction_id)
JOIN outcomes USING (transaction_id)
GROUP BY payment_method, reason_code
