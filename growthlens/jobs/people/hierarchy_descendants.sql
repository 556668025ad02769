-- Everyone whose line of managers reaches employee 1, found by walking up from each.
WITH RECURSIVE walks(employee_id, next_id, visited, path) AS (
    SELECT
        employee_id,
        manager_id,
        [employee_id],
        employee_name FROM employees WHERE employee_id <> 1
    UNION ALL
    SELECT
        walks.employee_id,
        boss.manager_id,
        list_append(visited, next_id),
        boss.employee_name || ' > ' || path
    FROM walks
    JOIN employees AS boss ON boss.employee_id = next_id
    WHERE next_id <> 1 AND NOT list_contains(visited, next_id)
)
SELECT employee_id, manager_id, employee_name, len(visited) AS level, path AS hierarchy_path
FROM walks
JOIN employees USING (employee_id)
WHERE next_id = 1
