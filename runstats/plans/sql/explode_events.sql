WITH d AS (SELECT DISTINCT ON (source) source, id, stats FROM run_documents),
x AS (SELECT source, id AS doc_id, generate_subscripts(stats, 1) AS i, stats FROM d),
exploded AS (SELECT source, doc_id, CAST(i - 1 AS BIGINT) AS seq, stats[i].id AS event_id, stats[i].state AS state,
                    stats[i].utcTimeStamp AS utcTimeStamp FROM x)
SELECT * FROM exploded
