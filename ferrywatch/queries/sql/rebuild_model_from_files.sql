WITH
    transfer_daily AS (SELECT * EXCLUDE (file_id) FROM load_daily_files),
    transfer_events AS (SELECT * EXCLUDE (file_id, event_date) FROM load_event_files),
    quality_results AS (SELECT * EXCLUDE (file_id) FROM load_quality_files)
SELECT * FROM ({site_day_core})
