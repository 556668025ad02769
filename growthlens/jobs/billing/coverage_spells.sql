-- Each account's maximal runs of covered days.
WITH terms AS (
    SELECT *, coalesce(end_date, DATE 'infinity') AS through
    FROM subscriptions
    WHERE account_id IS NOT NULL AND through >= start_date
),
openings AS (
    SELECT DISTINCT account_id, start_date AS spell_start
    FROM terms AS t
    WHERE NOT EXISTS (
        SELECT 1 FROM terms AS earlier
        WHERE earlier.account_id = t.account_id
            AND t.start_date - 1 BETWEEN earlier.start_date AND earlier.through
    )
),
spells AS (
    SELECT
        t.account_id,
        spell_start,
        nullif(max(through), DATE 'infinity') AS spell_end,
        count(*) AS terms
    FROM terms AS t
    ASOF JOIN openings AS o ON t.account_id = o.account_id AND t.start_date >= o.spell_start
    GROUP BY t.account_id, spell_start
)
SELECT
    account_id,
    row_number() OVER in_time AS spell_number,
    spell_start,
    spell_end,
    terms,
    spell_start - lag(spell_end) OVER in_time - 1 AS gap_days
FROM spells
WINDOW in_time AS (PARTITION BY account_id ORDER BY spell_start)
