-- When each viewer reached each step of the purchase funnel in sequence.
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
SELECT user_id, view_time, cart_time, purchase_time FROM paths WHERE view_time IS NOT NULL
