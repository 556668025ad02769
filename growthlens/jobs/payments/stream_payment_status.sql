-- Each transaction's first and last notice, and whether it is or ever was authorized.
WITH moments AS (
    SELECT transaction_id, event_time, count(*) FILTER (event_type = 'authorized') > 0 AS authorized
    FROM payment_events
    WHERE event_time IS NOT NULL
    GROUP BY transaction_id, event_time
)
SELECT
    transaction_id,
    min(event_time) AS first_time,
    max(event_time) AS final_time,
    arg_max(authorized, event_time) AS is_authorized,
    bool_or(authorized) AS ever_authorized
FROM moments
GROUP BY transaction_id
