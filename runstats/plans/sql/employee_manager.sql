WITH mgr AS (SELECT employee_id AS mid, min(employee_name) AS manager_name FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT e.employee_id, e.employee_name, e.division_id, e.manager_id, e.salary, m.manager_name
FROM employees e LEFT JOIN mgr m ON e.manager_id = m.mid
