-- Rows in id order, paired first with second, third with fourth and so on.
WITH seated AS (
    SELECT employee_id, employee_name, (rank() OVER (ORDER BY employee_id) - 1) // 2 AS bench
    FROM employees
)
SELECT
    own.employee_id AS original_id,
    ifnull(other.employee_id, own.employee_id) AS swapped_id,
    own.employee_name AS original_name,
    ifnull(other.employee_name, own.employee_name) AS swapped_name
FROM seated AS own
LEFT JOIN seated AS other ON other.bench = own.bench AND other.employee_id <> own.employee_id
