-- Units delivered per plant and month, summed since January and compared with the month before.
WITH received AS (
    SELECT
        plant,
        date_trunc('month', delivery_date)::DATE AS month,
        sum(ifnull(units_delivered, 0)) AS units
    FROM supplier_orders
    WHERE delivery_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        now.*,
        sum(past.units) FILTER (year(past.month) = year(now.month)) AS this_year,
        arg_max(past.units, past.month) FILTER (past.month < now.month) AS previous
    FROM received AS now
    JOIN received AS past ON past.plant IS NOT DISTINCT FROM now.plant AND past.month <= now.month
    GROUP BY ALL
)
SELECT
    plant,
    month,
    units::BIGINT AS monthly,
    this_year::BIGINT AS ytd_running,
    (units - previous) / nullif(previous, 0) AS mom
FROM compared
