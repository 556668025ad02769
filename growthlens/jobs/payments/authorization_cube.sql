-- Attempts and final authorizations for every combination of month, payment method and country.
WITH outcomes AS (
    SELECT transaction_id, event_type IS NOT DISTINCT FROM 'authorized' AS is_authorized
    FROM payment_events
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY event_time DESC, is_authorized DESC
    ) = 1
),
attempts AS (
    SELECT date_trunc('month', created_at)::DATE AS month, payment_method, country, is_authorized
    FROM (SELECT DISTINCT * FROM payments)
    LEFT JOIN outcomes USING (transaction_id)
    LEFT JOIN merchants USING (merchant_id)
    WHERE merchant_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    month,
    payment_method,
    country,
    concat_ws(
        ',',
        if(grouping(month) = 0, 'month', NULL),
        if(grouping(payment_method) = 0, 'payment_method', NULL),
        if(grouping(country) = 0, 'country', NULL)
    ) AS grouped_by,
    count(*) AS attempted_transactions,
    count(*) FILTER (is_authorized) AS authorized_transactions,
    authorized_transactions / attempted_transactions AS authorization_rate
FROM attempts
GROUP BY CUBE (month, payment_method, country)
HAVING count(*) > 0
