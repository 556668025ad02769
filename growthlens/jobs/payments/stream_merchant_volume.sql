-- Each merchant's attempts, authorizations and euros of the seven days ending on each date.
WITH attempts AS (
    SELECT DISTINCT
        p.*,
        amount::DECIMAL(26, 2) * if(p.currency = 'EUR', 1, rate_to_eur) AS euros
    FROM payments AS p
    LEFT JOIN fx_rates AS fx ON fx.currency = p.currency AND rate_date = created_at::DATE
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL
),
spread AS (SELECT *, created_at::DATE + unnest(range(7))::INT AS last_day FROM attempts)
SELECT
    merchant_id,
    last_day,
    count(*) AS attempted_transactions,
    count(*) FILTER (status = 'authorized') AS authorized_transactions,
    ifnull(sum(euros) FILTER (status = 'authorized'), 0)::DOUBLE AS volume_eur
FROM spread
GROUP BY merchant_id, last_day
