-- Attempts, final authorizations and authorized euros per merchant and month.
WITH attempts AS (
    SELECT DISTINCT
        p.*,
        date_trunc('month', created_at)::DATE AS month,
        amount::DECIMAL(26, 2) * if(p.currency = 'EUR', 1, rate_to_eur) AS euros
    FROM payments AS p
    LEFT JOIN fx_rates AS fx ON fx.currency = p.currency AND rate_date = created_at::DATE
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
)
SELECT
    merchant_id,
    month,
    count(*) AS attempted_transactions,
    count(*) FILTER (is_authorized) AS authorized_transactions,
    authorized_transactions / attempted_transactions AS authorization_rate,
    ifnull(sum(euros) FILTER (is_authorized), 0)::DOUBLE AS processed_volume
FROM attempts
LEFT JOIN outcomes USING (transaction_id)
GROUP BY merchant_id, month
