-- Each merchant's payers by the month of their first authorized payment there.
WITH attempts AS (
    SELECT DISTINCT
        p.*,
        date_trunc('month', created_at)::DATE AS month,
        amount::DECIMAL(26, 2) * if(p.currency = 'EUR', 1, rate_to_eur) AS euros
    FROM payments AS p
    LEFT JOIN fx_rates AS fx ON fx.currency = p.currency AND rate_date = created_at::DATE
    WHERE status = 'authorized'
        AND merchant_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
),
members AS (SELECT merchant_id, customer_id, min(month) AS cohort_month FROM attempts GROUP BY ALL),
sizes AS (SELECT merchant_id, cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT
    merchant_id,
    cohort_month,
    date_diff('month', cohort_month, month) AS age,
    cohort_size,
    count(DISTINCT customer_id) AS retained_customers,
    sum(ifnull(euros, 0))::DOUBLE AS volume_eur,
    sum(sum(ifnull(euros, 0))) OVER (PARTITION BY merchant_id, cohort_month ORDER BY month)::DOUBLE
        / cohort_size AS cumulative_ltv
FROM attempts
JOIN members USING (merchant_id, customer_id)
JOIN sizes USING (merchant_id, cohort_month)
GROUP BY merchant_id, cohort_month, month, cohort_size
