SELECT id,
  min(utcTimeStamp) FILTER (WHERE state = 'NEW') AS "NEW",
  min(utcTimeStamp) FILTER (WHERE state = 'QUEUED_FOR_PROCESSING') AS "QUEUED_FOR_PROCESSING",
  min(utcTimeStamp) FILTER (WHERE state = 'PRE_PROCESSING') AS "PRE_PROCESSING",
  min(utcTimeStamp) FILTER (WHERE state = 'FILE_TO_TIFF_CONVERSION_PROCESSING') AS "FILE_TO_TIFF_CONVERSION_PROCESSING",
  min(utcTimeStamp) FILTER (WHERE state = 'FILE_TO_TIFF_CONVERSION_FINISHED') AS "FILE_TO_TIFF_CONVERSION_FINISHED",
  min(utcTimeStamp) FILTER (WHERE state = 'OCR_PROCESSING') AS "OCR_PROCESSING",
  min(utcTimeStamp) FILTER (WHERE state = 'OCR_FINISHED') AS "OCR_FINISHED",
  min(utcTimeStamp) FILTER (WHERE state = 'PRE_PROCESSING_FINISHED') AS "PRE_PROCESSING_FINISHED",
  min(utcTimeStamp) FILTER (WHERE state = 'PIPELINE_PROCESSING') AS "PIPELINE_PROCESSING",
  min(utcTimeStamp) FILTER (WHERE state = 'PIPELINE_FINISHED') AS "PIPELINE_FINISHED",
  min(utcTimeStamp) FILTER (WHERE state = 'POST_PROCESSING') AS "POST_PROCESSING",
  min(utcTimeStamp) FILTER (WHERE state = 'DOCUMENT_PROCESSED') AS "DOCUMENT_PROCESSED"
FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL
GROUP BY id
