SELECT employee_id, employee_name, division_id, manager_id, salary,
       coalesce(employee_id IS NOT NULL AND length(employee_id) <= 9 AND coalesce(length(employee_name) <= 9, true)
                AND division_id IS NOT NULL AND length(division_id) <= 7 AND coalesce(length(manager_id) <= 9, true), false) AS valid
FROM employees
