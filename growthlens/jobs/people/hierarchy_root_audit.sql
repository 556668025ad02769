-- Where each employee's line of managers ends or starts to repeat.
WITH RECURSIVE walks(employee_id, next_id, visited) AS (
    SELECT employee_id, manager_id, [employee_id] FROM employees
    UNION ALL
    SELECT walks.employee_id, boss.manager_id, list_append(visited, next_id)
    FROM walks
    JOIN employees AS boss ON boss.employee_id = next_id
    WHERE NOT list_contains(visited, next_id)
),
endings AS (
    SELECT *, list_position(visited, next_id) AS loop_entry
    FROM walks
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY employee_id)
)
SELECT
    employee_id,
    CASE
        WHEN next_id IS NULL THEN 'rooted'
        WHEN loop_entry IS NULL THEN 'orphaned'
        WHEN loop_entry = 1 THEN 'in_loop'
        ELSE 'under_loop'
    END AS status,
    if(loop_entry IS NULL, visited[-1], list_min(visited[loop_entry:])) AS top_id,
    ifnull(loop_entry, len(visited)) - 1 AS depth
FROM endings
