WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
firsts AS (SELECT id, state, min(utcTimeStamp) AS t FROM ev GROUP BY id, state),
ids AS (SELECT DISTINCT id FROM ev),
s AS (SELECT DISTINCT ON (step_no) step_no, from_state, to_state FROM step_model WHERE model = 'coarse')
SELECT ids.id, s.step_no, s.from_state, s.to_state, b.t - a.t AS duration_ms
FROM ids CROSS JOIN s
LEFT JOIN firsts a ON a.id = ids.id AND a.state = s.from_state
LEFT JOIN firsts b ON b.id = ids.id AND b.state = s.to_state
