-- The sequential funnel per country, with the median minutes between steps.
WITH timelines AS (
    SELECT
        user_id,
        min(event_time) FILTER (event_type = 'view_product') AS view_time,
        list(event_time) FILTER (event_type = 'add_to_cart') AS carts,
        list(event_time) FILTER (event_type = 'purchase') AS buys
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
),
carted AS (
    SELECT *, list_min([t FOR t IN carts IF t >= view_time]) AS cart_time FROM timelines
),
paths AS (
    SELECT *, list_min([t FOR t IN buys IF t >= cart_time]) AS purchase_time FROM carted
)
SELECT
    country,
    count(*) AS viewed_users,
    count(cart_time) AS added_users,
    count(purchase_time) AS purchased_users,
    median(date_diff('microsecond', view_time, cart_time) / 60e6) AS median_minutes_to_cart,
    median(date_diff('microsecond', cart_time, purchase_time) / 60e6) AS median_minutes_to_purchase
FROM paths
LEFT JOIN app_users USING (user_id)
WHERE view_time IS NOT NULL
GROUP BY country
