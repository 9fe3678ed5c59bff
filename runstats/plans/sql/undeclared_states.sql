WITH rows AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events)
SELECT state, count(*) AS n_events, count(DISTINCT id) AS n_runs FROM rows
WHERE state IS NULL OR state NOT IN ('NEW', 'QUEUED_FOR_PROCESSING', 'PRE_PROCESSING', 'FILE_TO_TIFF_CONVERSION_PROCESSING',
  'FILE_TO_TIFF_CONVERSION_FINISHED', 'OCR_PROCESSING', 'OCR_FINISHED', 'PRE_PROCESSING_FINISHED', 'PIPELINE_PROCESSING',
  'PIPELINE_FINISHED', 'POST_PROCESSING', 'DOCUMENT_PROCESSED')
GROUP BY state
