-- Each payment once, with its amount in euros at the rate of its creation date.
WITH attempts AS (
    SELECT DISTINCT
        p.*,
        amount::DECIMAL(26, 2) * if(p.currency = 'EUR', 1, rate_to_eur) AS euros
    FROM payments AS p
    LEFT JOIN fx_rates AS fx ON fx.currency = p.currency AND rate_date = created_at::DATE
)
SELECT
    transaction_id,
    merchant_id,
    created_at,
    amount::DOUBLE AS amount,
    currency,
    euros::DOUBLE AS base_amount
FROM attempts
