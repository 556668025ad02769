-- MRR remaining of each start month in the first half of 2024, rounded half away from zero.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE through >= start_date
),
months AS (
    SELECT unnest(range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS month
),
cents AS (
    SELECT
        cohorts.month AS cohort_month,
        date_diff('month', cohorts.month, later.month) AS months_since_signup,
        (100 * ifnull(sum(mrr) FILTER (through >= later.month), 0))::HUGEINT AS kept,
        (100 * if(count(start_date) > 0, ifnull(sum(mrr), 0), NULL))::HUGEINT AS won
    FROM months AS cohorts
    JOIN months AS later ON later.month >= cohorts.month
    JOIN terms ON start_date BETWEEN cohorts.month AND last_day(cohorts.month)
    GROUP BY cohorts.month, later.month
)
SELECT
    cohort_month,
    months_since_signup,
    kept / 100 AS remaining_mrr,
    won / 100 AS initial_mrr,
    sign(kept * won) * ((20000 * abs(kept) + abs(won)) // nullif(2 * abs(won), 0)) / 1e4 AS nrr
FROM cents
