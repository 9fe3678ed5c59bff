SELECT DISTINCT employee_id, 'division_id' AS "column", division_id AS value FROM employees e
WHERE division_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM divisions d WHERE d.division_id = e.division_id)
UNION
SELECT DISTINCT employee_id, 'manager_id', manager_id FROM employees e
WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
