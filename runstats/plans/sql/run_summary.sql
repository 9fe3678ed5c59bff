WITH d AS (SELECT DISTINCT ON (source) source, id, stats FROM run_documents)
SELECT source, id, CAST(len(stats) AS INTEGER) AS n_events,
       CASE WHEN len(stats) > 0 THEN stats[1].state END AS first_state,
       CASE WHEN len(stats) > 0 THEN stats[len(stats)].state END AS last_state
FROM d
