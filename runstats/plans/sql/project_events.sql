SELECT user_id AS id, 'events' AS source, event_id AS seq, event_type AS state,
       CAST(floor(epoch_us(ts) / 1000.0) AS BIGINT) AS ts_ms
FROM events
