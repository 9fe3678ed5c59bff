WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, state ORDER BY source, seq, utcTimeStamp) AS rn FROM ev)
SELECT id, state, utcTimeStamp FROM ranked WHERE rn = 1
