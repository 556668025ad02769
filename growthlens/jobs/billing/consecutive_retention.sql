-- Per month of the first term, the accounts covered in all of the next one, two and three months.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
signups AS (
    SELECT account_id, date_trunc('month', min(start_date))::DATE AS signup_month
    FROM terms
    GROUP BY account_id
),
ages AS (SELECT *, unnest([1, 2, 3]) AS age FROM signups),
following AS (SELECT *, (signup_month + to_months(age))::DATE AS month FROM ages),
cover AS (
    SELECT
        signup_month,
        list(age) FILTER (start_date <= last_day(month) AND through >= month) AS covered
    FROM following
    JOIN terms USING (account_id)
    GROUP BY account_id, signup_month
)
SELECT
    signup_month,
    count(*) AS total_customers,
    count(*) FILTER (list_has_all(covered, [1])) AS retained_month_1,
    count(*) FILTER (list_has_all(covered, [1, 2])) AS retained_month_2,
    count(*) FILTER (list_has_all(covered, [1, 2, 3])) AS retained_month_3
FROM cover
GROUP BY signup_month
