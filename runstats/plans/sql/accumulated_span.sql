WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
ordered AS (SELECT *, row_number() OVER (PARTITION BY id, source ORDER BY seq, utcTimeStamp, state) AS pos
            FROM ev WHERE state IN ('PRE_PROCESSING', 'PIPELINE_FINISHED')),
ends AS (SELECT * FROM ordered WHERE state = 'PIPELINE_FINISHED'),
starts AS (SELECT * FROM ordered WHERE state = 'PRE_PROCESSING'),
pairs AS (SELECT e.id, e.source, e.seq, s.utcTimeStamp AS start_ms, e.utcTimeStamp AS end_ms,
                 e.utcTimeStamp - s.utcTimeStamp AS span_ms
          FROM ends e ASOF LEFT JOIN starts s ON e.id = s.id AND e.source = s.source AND e.pos > s.pos),
sums AS (SELECT id, sum(span_ms) AS processing_ms FROM pairs WHERE start_ms IS NOT NULL GROUP BY id)
SELECT ids.id, CAST(sums.processing_ms AS BIGINT) AS processing_ms
FROM (SELECT DISTINCT id FROM ev) ids LEFT JOIN sums USING (id)
