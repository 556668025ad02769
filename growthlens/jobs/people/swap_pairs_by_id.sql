-- Each odd id with the even one above it, and the other way around.
SELECT
    own.employee_id AS original_id,
    ifnull(other.employee_id, own.employee_id) AS swapped_id,
    own.employee_name AS original_name,
    if(other.employee_id IS NULL, own.employee_name, other.employee_name) AS swapped_name
FROM employees AS own
LEFT JOIN employees AS other
    ON other.employee_id = own.employee_id::HUGEINT + 2 * (own.employee_id & 1) - 1
