WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_events,
                  count(*) FILTER (WHERE state = 'DOCUMENT_PROCESSED') OVER (PARTITION BY id) AS n_done,
                  row_number() OVER (PARTITION BY id ORDER BY utcTimeStamp DESC, source DESC, seq DESC, state DESC) AS rn
           FROM ev)
SELECT id, n_events, state AS last_state, utcTimeStamp AS last_ms FROM ranked WHERE n_done = 0 AND rn = 1
