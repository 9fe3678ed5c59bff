WITH ev AS (SELECT user_id AS id, event_type AS state, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS t FROM events
       WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT id, state, min(t) AS t FROM ev GROUP BY id, state),
ids AS (SELECT DISTINCT id FROM ev),
durations AS (
  SELECT ids.id, s.step_no, s.step, b.t - a.t AS duration_ms
  FROM ids CROSS JOIN (VALUES (1, 'A.signup -> view', 'signup', 'view'), (2, 'B.view -> click', 'view', 'click'),
                              (3, 'C.click -> purchase', 'click', 'purchase')) AS s(step_no, step, from_state, to_state)
  LEFT JOIN firsts a ON a.id = ids.id AND a.state = s.from_state
  LEFT JOIN firsts b ON b.id = ids.id AND b.state = s.to_state)
SELECT step_no, step, count(duration_ms) AS n, min(duration_ms) AS min, max(duration_ms) AS max,
       avg(duration_ms) AS mean, quantile_cont(duration_ms, 0.1) AS percentile10,
       quantile_cont(duration_ms, 0.5) AS percentile50, quantile_cont(duration_ms, 0.9) AS percentile90
FROM durations GROUP BY step_no, step
