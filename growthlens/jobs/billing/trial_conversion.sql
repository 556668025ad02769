-- Accounts whose first paid term starts with or after their first trial.
WITH terms AS (
    SELECT * FROM subscriptions
    WHERE account_id IS NOT NULL AND coalesce(end_date, start_date) >= start_date
),
tried AS (
    SELECT account_id, min(start_date) AS began FROM terms WHERE plan_name = 'trial' GROUP BY ALL
),
waits AS (
    SELECT began, min(start_date - began) FILTER (mrr > 0) AS days
    FROM tried
    JOIN terms USING (account_id)
    GROUP BY account_id, began
)
SELECT
    date_trunc('month', began)::DATE AS trial_month,
    count(*) AS trials,
    count(days) AS converted,
    converted / trials AS conversion_rate,
    avg(days) AS avg_days_to_convert
FROM waits
WHERE ifnull(days >= 0, true)
GROUP BY trial_month
