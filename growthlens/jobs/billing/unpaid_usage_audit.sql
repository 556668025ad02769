-- Every event against all terms of its account that had started by its day.
WITH judged AS (
    SELECT
        company_id,
        user_id,
        day,
        CASE
            WHEN bool_or(mrr > 0 AND day <= ifnull(end_date, day)) THEN 'paid'
            WHEN bool_or(start_date <= day AND day <= ifnull(end_date, day)) THEN 'free'
            WHEN bool_or(end_date < day) THEN 'lapsed'
            ELSE 'unsubscribed'
        END AS cover
    FROM (SELECT *, event_time::DATE AS day FROM user_events)
    LEFT JOIN (FROM subscriptions WHERE ifnull(end_date, start_date) >= start_date)
        ON account_id = company_id AND start_date <= day
    WHERE company_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY event_id, company_id, user_id, day
)
SELECT
    company_id AS account_id,
    date_trunc('month', day)::DATE AS month,
    cover,
    count(*) AS events,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT day) AS active_days
FROM judged
GROUP BY ALL
