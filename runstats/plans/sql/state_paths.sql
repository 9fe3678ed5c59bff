WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
files AS (SELECT id, source, string_agg(state, ' -> ' ORDER BY seq, utcTimeStamp, state) AS path,
                 arg_max(utcTimeStamp, (seq, utcTimeStamp, state)) - arg_min(utcTimeStamp, (seq, utcTimeStamp, state)) AS elapsed
          FROM ev GROUP BY id, source)
SELECT path, count(*) AS n_files, count(DISTINCT id) AS n_runs, avg(elapsed) AS mean_elapsed_ms FROM files GROUP BY path
