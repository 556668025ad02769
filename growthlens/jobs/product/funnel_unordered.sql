-- Users per funnel step in any order, with rates rounded half up.
WITH done AS (
    SELECT DISTINCT user_id, event_type
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
counts AS (
    SELECT
        count(*) FILTER (event_type = 'view_product') AS v,
        count(*) FILTER (event_type = 'add_to_cart') AS c,
        count(*) FILTER (event_type = 'purchase') AS p
    FROM done
)
SELECT
    v AS viewed_users,
    c AS added_users,
    p AS purchased_users,
    (20000 * c + v) // nullif(2 * v, 0) / 1e4 AS view_to_cart_rate,
    (20000 * p + c) // nullif(2 * c, 0) / 1e4 AS cart_to_purchase_rate,
    (20000 * p + v) // nullif(2 * v, 0) / 1e4 AS view_to_purchase_rate
FROM counts
