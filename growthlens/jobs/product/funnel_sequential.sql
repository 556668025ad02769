-- Users per funnel step in sequence, with rates rounded half up.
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
),
counts(v, c, p) AS (SELECT count(view_time), count(cart_time), count(purchase_time) FROM paths)
SELECT
    v AS viewed_users,
    c AS added_users,
    p AS purchased_users,
    (20000 * c + v) // nullif(2 * v, 0) / 1e4 AS view_to_cart_rate,
    (20000 * p + c) // nullif(2 * c, 0) / 1e4 AS cart_to_purchase_rate,
    (20000 * p + v) // nullif(2 * v, 0) / 1e4 AS view_to_purchase_rate
FROM counts
