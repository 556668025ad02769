-- For each employee, everyone else whose line of managers reaches them.
WITH RECURSIVE walks(employee_id, next_id, visited) AS (
    SELECT employee_id, manager_id, [employee_id] FROM employees
    UNION ALL
    SELECT walks.employee_id, boss.manager_id, list_append(visited, next_id)
    FROM walks
    JOIN employees AS boss ON boss.employee_id = next_id
    WHERE NOT list_contains(visited, next_id)
),
reports AS (
    SELECT visited[-1] AS boss_id, len(visited) - 1 AS steps, salary AS pay
    FROM walks
    JOIN employees USING (employee_id)
    WHERE len(visited) > 1
)
SELECT
    employee_id,
    count(*) FILTER (steps = 1) AS direct_reports,
    count(steps) AS total_reports,
    ifnull(sum(pay), 0)::BIGINT AS reports_payroll,
    ifnull(max(steps), 0) AS levels_below
FROM employees
LEFT JOIN reports ON boss_id = employee_id
GROUP BY employee_id
