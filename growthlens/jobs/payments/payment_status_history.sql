-- Runs of one status: their ranks among all times and among the status's times rise together.
WITH statuses AS (
    SELECT transaction_id, event_time, event_type AS status
    FROM payment_events
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, event_time
        ORDER BY event_type IS DISTINCT FROM 'authorized', event_type NULLS LAST
    ) = 1
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY transaction_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY transaction_id, status ORDER BY event_time) AS run
    FROM statuses
)
SELECT
    transaction_id,
    row_number() OVER in_time AS version,
    status,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER in_time AS valid_to
FROM numbered
GROUP BY transaction_id, status, run
WINDOW in_time AS (PARTITION BY transaction_id ORDER BY min(event_time))
