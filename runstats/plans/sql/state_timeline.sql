WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL)
SELECT id, state, list(utcTimeStamp ORDER BY source, seq, utcTimeStamp) AS ts_list
FROM ev GROUP BY id, state
