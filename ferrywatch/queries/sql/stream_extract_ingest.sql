WITH transfer_events AS (SELECT * EXCLUDE (file_id, event_date) FROM load_event_files)
SELECT * FROM ({batch_reliability})
