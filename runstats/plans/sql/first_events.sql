SELECT id, state, min(utcTimeStamp) AS utcTimeStamp
FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL
GROUP BY id, state
