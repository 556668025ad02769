-- Attempts and losses per payment method, in the month of each rate drop and the one before.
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
decided AS (SELECT * FROM attempts LEFT JOIN outcomes USING (transaction_id)),
monthly AS (
    SELECT merchant_id, month, count(*) AS tried, count(*) FILTER (is_authorized) AS won
    FROM decided
    GROUP BY merchant_id, month
),
drops AS (
    SELECT now.merchant_id, now.month, now.tried, was.month AS earlier, was.tried AS tried_earlier
    FROM monthly AS now
    ASOF JOIN monthly AS was ON now.merchant_id = was.merchant_id AND now.month > was.month
    WHERE 20 * (was.won * now.tried - now.won * was.tried) > now.tried * was.tried
)
SELECT
    drops.merchant_id,
    drops.month,
    payment_method,
    count(*) FILTER (d.month = drops.month) AS attempts,
    count(*) FILTER (d.month = drops.month AND is_authorized IS NOT TRUE) AS lost,
    count(*) FILTER (d.month = earlier) AS previous_attempts,
    count(*) FILTER (d.month = earlier AND is_authorized IS NOT TRUE) AS previous_lost,
    100 * lost / tried AS loss_pp,
    100 * previous_lost / tried_earlier AS previous_loss_pp
FROM drops
JOIN decided AS d ON d.merchant_id = drops.merchant_id AND d.month IN (drops.month, earlier)
GROUP BY drops.merchant_id, drops.month, payment_method, tried, tried_earlier
