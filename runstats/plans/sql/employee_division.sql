SELECT e.employee_id, e.employee_name, e.division_id, e.manager_id, e.salary, d.division_name, d.division_region
FROM employees e JOIN divisions d ON e.division_id = d.division_id
