WITH mgr AS (SELECT employee_id AS mid, min(employee_name) AS manager_name FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id),
pairs AS (SELECT e.*, d.division_name, d.division_region,
                 row_number() OVER (PARTITION BY e.division_id ORDER BY e.salary DESC, e.employee_id, d.division_name) AS rn
          FROM employees e JOIN divisions d ON e.division_id = d.division_id WHERE e.salary IS NOT NULL)
SELECT p.division_id, p.employee_id, p.employee_name AS name, p.salary, p.division_name AS division,
       p.division_region AS region, p.manager_id, m.manager_name
FROM pairs p LEFT JOIN mgr m ON p.manager_id = m.mid WHERE rn = 3
