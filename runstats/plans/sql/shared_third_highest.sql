WITH emp AS (SELECT c_custkey, c_name, c_nationkey, c_acctbal, CASE WHEN c_custkey >= 10 THEN c_custkey // 10 END AS manager_id
             FROM customer),
div AS (SELECT n_nationkey, n_name, r_name FROM nation JOIN region ON n_regionkey = r_regionkey),
pick AS (SELECT * FROM emp JOIN div ON c_nationkey = n_nationkey WHERE c_acctbal IS NOT NULL
         ORDER BY c_acctbal DESC, c_custkey LIMIT 1 OFFSET 2)
SELECT p.c_name AS name, CAST(p.c_acctbal AS DOUBLE) AS salary, p.n_name AS division, p.r_name AS region,
       CAST(p.manager_id AS BIGINT) AS manager_id, m.c_name AS manager_name
FROM pick p LEFT JOIN customer m ON m.c_custkey = p.manager_id
