WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
files AS (SELECT id, source, count(*) AS n,
                 last(utcTimeStamp ORDER BY seq, utcTimeStamp, state) - first(utcTimeStamp ORDER BY seq, utcTimeStamp, state) AS e
          FROM ev GROUP BY id, source),
elapsed AS (SELECT id, CAST(sum(e) AS BIGINT) AS elapsed_ms FROM files WHERE n >= 2 GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY elapsed_ms DESC, id) AS INTEGER) AS position, id, elapsed_ms
FROM elapsed ORDER BY elapsed_ms DESC, id LIMIT 5
