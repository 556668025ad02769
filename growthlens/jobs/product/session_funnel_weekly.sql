-- Per week of their start, the sessions that reach each funnel step in sequence.
WITH paused AS (
    SELECT
        *,
        coalesce(event_time > lag(event_time) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time)
),
tagged AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time)::BIGINT AS session_id
    FROM paused
),
timelines AS (
    SELECT
        date_trunc('week', min(event_time))::DATE AS week,
        min(event_time) FILTER (event_type = 'view_product') AS view_time,
        list(event_time) FILTER (event_type = 'add_to_cart') AS carts,
        list(event_time) FILTER (event_type = 'purchase') AS buys
    FROM tagged
    GROUP BY user_id, session_id
),
carted AS (
    SELECT *, list_min([t FOR t IN carts IF t >= view_time]) AS cart_time FROM timelines
),
paths AS (
    SELECT *, list_min([t FOR t IN buys IF t >= cart_time]) AS purchase_time FROM carted
)
SELECT
    week,
    count(*) AS sessions,
    count(view_time) AS viewed_sessions,
    count(cart_time) AS added_sessions,
    count(purchase_time) AS purchased_sessions,
    (20000 * purchased_sessions + viewed_sessions) // nullif(2 * viewed_sessions, 0) / 1e4
        AS view_to_purchase_rate
FROM paths
GROUP BY week
