WITH checks AS (
  SELECT 'employees' AS "table", employee_id AS row_key, 'employee_id' AS "column", 'not_null' AS rule, NULL AS value FROM employees WHERE employee_id IS NULL
  UNION ALL SELECT 'employees', employee_id, 'employee_id', 'max_length', employee_id FROM employees WHERE length(employee_id) > 9
  UNION ALL SELECT 'employees', employee_id, 'employee_name', 'max_length', employee_name FROM employees WHERE length(employee_name) > 9
  UNION ALL SELECT 'employees', employee_id, 'division_id', 'not_null', NULL FROM employees WHERE division_id IS NULL
  UNION ALL SELECT 'employees', employee_id, 'division_id', 'max_length', division_id FROM employees WHERE length(division_id) > 7
  UNION ALL SELECT 'employees', employee_id, 'manager_id', 'max_length', manager_id FROM employees WHERE length(manager_id) > 9
  UNION ALL SELECT 'divisions', division_id, 'division_id', 'not_null', NULL FROM divisions WHERE division_id IS NULL
  UNION ALL SELECT 'divisions', division_id, 'division_id', 'max_length', division_id FROM divisions WHERE length(division_id) > 7
  UNION ALL SELECT 'divisions', division_id, 'division_name', 'not_null', NULL FROM divisions WHERE division_name IS NULL
  UNION ALL SELECT 'divisions', division_id, 'division_name', 'max_length', division_name FROM divisions WHERE length(division_name) > 10
  UNION ALL SELECT 'divisions', division_id, 'division_region', 'not_null', NULL FROM divisions WHERE division_region IS NULL
  UNION ALL SELECT 'divisions', division_id, 'division_region', 'max_length', division_region FROM divisions WHERE length(division_region) > 7)
SELECT DISTINCT * FROM checks
