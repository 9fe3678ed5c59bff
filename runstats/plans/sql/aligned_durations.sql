WITH ev AS (SELECT DISTINCT id, source, seq, state, utcTimeStamp FROM state_events WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL),
occ AS (SELECT *, row_number() OVER (PARTITION BY id, source, state ORDER BY seq, utcTimeStamp, state) AS occurrence FROM ev)
SELECT a.id, a.source, s.step_no, s.step, CAST(a.occurrence AS INTEGER) AS occurrence, b.utcTimeStamp - a.utcTimeStamp AS duration_ms
FROM (VALUES (1, 'A.NEW -> QUEUED_FOR_PROCESSING', 'NEW', 'QUEUED_FOR_PROCESSING'),
        (2, 'B.QUEUED_FOR_PROCESSING -> PRE_PROCESSING', 'QUEUED_FOR_PROCESSING', 'PRE_PROCESSING'),
        (3, 'C.PRE_PROCESSING -> FILE_TO_TIFF_CONVERSION_PROCESSING', 'PRE_PROCESSING', 'FILE_TO_TIFF_CONVERSION_PROCESSING'),
        (4, 'D.FILE_TO_TIFF_CONVERSION_PROCESSING -> FILE_TO_TIFF_CONVERSION_FINISHED', 'FILE_TO_TIFF_CONVERSION_PROCESSING', 'FILE_TO_TIFF_CONVERSION_FINISHED'),
        (5, 'E.FILE_TO_TIFF_CONVERSION_FINISHED -> OCR_PROCESSING', 'FILE_TO_TIFF_CONVERSION_FINISHED', 'OCR_PROCESSING'),
        (6, 'F.OCR_PROCESSING -> OCR_FINISHED', 'OCR_PROCESSING', 'OCR_FINISHED'),
        (7, 'G.OCR_FINISHED -> PRE_PROCESSING_FINISHED', 'OCR_FINISHED', 'PRE_PROCESSING_FINISHED'),
        (8, 'H.PRE_PROCESSING_FINISHED -> PIPELINE_PROCESSING', 'PRE_PROCESSING_FINISHED', 'PIPELINE_PROCESSING'),
        (9, 'I.PIPELINE_PROCESSING -> PIPELINE_FINISHED', 'PIPELINE_PROCESSING', 'PIPELINE_FINISHED'),
        (10, 'J.PIPELINE_FINISHED -> POST_PROCESSING', 'PIPELINE_FINISHED', 'POST_PROCESSING'),
        (11, 'K.POST_PROCESSING -> DOCUMENT_PROCESSED', 'POST_PROCESSING', 'DOCUMENT_PROCESSED')) AS s(step_no, step, from_state, to_state)
JOIN occ a ON a.state = s.from_state
JOIN occ b ON b.state = s.to_state AND b.id = a.id AND b.source = a.source AND b.occurrence = a.occurrence
