WITH mgr AS (SELECT employee_id AS mid, min(employee_name) AS manager_name FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id),
pairs AS (SELECT e.*, d.division_name, d.division_region FROM employees e JOIN divisions d ON e.division_id = d.division_id
          WHERE e.salary IS NOT NULL),
pick AS (SELECT * FROM pairs ORDER BY salary DESC, employee_id, division_name LIMIT 1 OFFSET 2)
SELECT p.employee_name AS name, p.salary, p.division_name AS division, p.division_region AS region, p.manager_id, m.manager_name
FROM pick p LEFT JOIN mgr m ON p.manager_id = m.mid
