WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
firsts AS (SELECT state, min(source) AS src FROM ev GROUP BY state),
firstpos AS (SELECT f.state, f.src, min(e.seq) AS sq FROM firsts f JOIN ev e ON e.state = f.state AND e.source = f.src GROUP BY f.state, f.src),
numbered AS (SELECT state, row_number() OVER (ORDER BY src, sq, state) AS k, lead(state) OVER (ORDER BY src, sq, state) AS nxt FROM firstpos)
SELECT CAST(k AS INTEGER) AS step_no, state AS from_state, nxt AS to_state FROM numbered WHERE nxt IS NOT NULL
