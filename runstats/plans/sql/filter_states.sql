SELECT * FROM state_events WHERE state IN ('PRE_PROCESSING', 'PIPELINE_FINISHED')
