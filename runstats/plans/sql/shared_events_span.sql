WITH ev AS (SELECT user_id AS id, event_type AS state, CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS t FROM events
       WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT id, state, min(t) AS t FROM ev GROUP BY id, state)
SELECT id, min(t) FILTER (WHERE state = 'view') AS start_ms, min(t) FILTER (WHERE state = 'purchase') AS end_ms,
       min(t) FILTER (WHERE state = 'purchase') - min(t) FILTER (WHERE state = 'view') AS span_ms
FROM firsts GROUP BY id
