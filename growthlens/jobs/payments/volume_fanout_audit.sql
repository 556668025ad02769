-- Amounts summed once per finally authorized payment, and once per authorization notice.
WITH attempts AS (
    SELECT DISTINCT p.*, date_trunc('month', created_at)::DATE AS month
    FROM payments AS p
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL
),
outcomes AS (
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
joined AS (
    SELECT attempts.*, is_authorized, row_number() OVER (PARTITION BY transaction_id) AS copy
    FROM attempts
    JOIN payment_events USING (transaction_id)
    LEFT JOIN outcomes USING (transaction_id)
    WHERE event_type = 'authorized'
),
sums AS (
    SELECT
        merchant_id,
        month,
        ifnull(sum(amount) FILTER (is_authorized AND copy = 1), 0) AS once,
        ifnull(sum(amount), 0) AS fanned_out
    FROM joined
    GROUP BY merchant_id, month
)
SELECT
    merchant_id,
    month,
    once::DOUBLE AS correct_authorized_volume,
    fanned_out::DOUBLE AS naive_authorized_volume,
    (fanned_out - once)::DOUBLE AS volume_difference
FROM sums
