-- Seats and MRR per account on the last day of each month with events, against its users.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
usage AS (
    SELECT
        company_id AS account_id,
        date_trunc('month', event_time)::DATE AS month,
        count(DISTINCT user_id) AS users
    FROM user_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
booked AS (
    SELECT
        account_id,
        month,
        sum(ifnull(seats, 0))::BIGINT AS seats,
        sum(ifnull(mrr, 0))::DOUBLE AS mrr
    FROM terms
    JOIN (SELECT DISTINCT month FROM usage) ON last_day(month) BETWEEN start_date AND through
    GROUP BY account_id, month
)
SELECT booked.*, ifnull(users, 0) AS active_users, active_users / nullif(seats, 0) AS utilization
FROM booked
LEFT JOIN usage USING (account_id, month)
