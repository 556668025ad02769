-- Merchant months whose authorization rate fell by more than a twentieth of all attempts.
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
)
SELECT
    now.merchant_id,
    now.month,
    now.won / now.tried AS authorization_rate,
    was.won / was.tried AS previous_month_authorization_rate,
    100 * (now.won / now.tried - was.won / was.tried) AS authorization_rate_change_pp
FROM monthly AS now
ASOF JOIN monthly AS was ON now.merchant_id = was.merchant_id AND now.month > was.month
WHERE 20 * (was.won * now.tried - now.won * was.tried) > now.tried * was.tried
