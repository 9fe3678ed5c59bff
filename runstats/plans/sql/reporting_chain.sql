WITH RECURSIVE nodes AS (
  SELECT employee_id, min(manager_id) AS mgr FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id),
walk(start, cur, depth, path, looped) AS (
  SELECT employee_id, employee_id, 0, [employee_id], false FROM nodes
  UNION ALL
  SELECT w.start, n2.employee_id, w.depth + 1, list_append(w.path, n2.employee_id), list_contains(w.path, n2.employee_id)
  FROM walk w JOIN nodes n1 ON n1.employee_id = w.cur JOIN nodes n2 ON n2.employee_id = n1.mgr
  WHERE NOT w.looped),
summary AS (SELECT start, bool_or(looped) AS in_cycle, arg_max(cur, depth) AS top_id, max(depth) AS depth FROM walk GROUP BY start)
SELECT s.start AS employee_id,
       CASE WHEN NOT s.in_cycle THEN CAST(s.depth AS INTEGER) END AS depth,
       CASE WHEN NOT s.in_cycle THEN s.top_id END AS top_id,
       CASE WHEN NOT s.in_cycle THEN n.mgr IS NOT NULL END AS dangling,
       s.in_cycle
FROM summary s JOIN nodes n ON n.employee_id = s.top_id
