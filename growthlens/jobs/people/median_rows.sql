-- Employees with as many colleagues below them as above, give or take one.
SELECT employee_id, company, salary::BIGINT AS salary
FROM employees
WHERE salary IS NOT NULL
QUALIFY abs(
    rank() OVER (PARTITION BY company ORDER BY salary, employee_id)
    - rank() OVER (PARTITION BY company ORDER BY salary DESC, employee_id DESC)
) <= 1
