WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
t AS (SELECT *, lag(state) OVER w AS from_state, lag(utcTimeStamp) OVER w AS prev
      FROM ev WINDOW w AS (PARTITION BY id, source ORDER BY seq, utcTimeStamp, state))
SELECT from_state, state AS to_state, count(*) AS n_transitions, count(DISTINCT id) AS n_runs,
       avg(utcTimeStamp - prev) AS mean_gap_ms
FROM t WHERE prev IS NOT NULL GROUP BY from_state, state
