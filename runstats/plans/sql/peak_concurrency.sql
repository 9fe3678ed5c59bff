WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
stays AS (SELECT * FROM (
  SELECT state, utcTimeStamp AS s, lead(utcTimeStamp) OVER (PARTITION BY id, source ORDER BY seq, utcTimeStamp, state) AS e FROM ev)
  WHERE e > s),
changes AS (SELECT state, t, sum(d) AS d FROM (
  SELECT state, s AS t, 1 AS d FROM stays UNION ALL SELECT state, e, -1 FROM stays) GROUP BY ALL),
running AS (SELECT state, t, sum(d) OVER (PARTITION BY state ORDER BY t) AS n FROM changes)
SELECT state, max(n)::BIGINT AS peak, arg_max(t, (n, -t)) AS peak_at_ms FROM running GROUP BY state
