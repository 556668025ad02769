-- Orders, spend, refused deliveries and days from order to delivery, per supplier.
SELECT
    supplier_id,
    count(*) AS orders,
    count(*) - count(delivery_date) AS open_orders,
    sum(ifnull(spend, 0))::DOUBLE AS spend,
    count(delivery_date) FILTER (units_delivered = 0) / nullif(count(delivery_date), 0)
        AS refusal_rate,
    quantile_cont(delivery_date - order_date, 0.5) AS median_lead_days,
    quantile_cont(delivery_date - order_date, 0.9) AS p90_lead_days
FROM supplier_orders
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id
