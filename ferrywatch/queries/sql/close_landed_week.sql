WITH days AS (
    SELECT *, 0 AS landed FROM transfer_daily
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id), 1 AS landed FROM load_daily_files WHERE site_id IS NOT NULL AND event_date IS NOT NULL
), batches AS (
    SELECT *, 0 AS landed FROM dated_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id), 1 AS landed FROM load_event_files
), closed AS (
    WITH transfer_daily AS (
        SELECT * EXCLUDE (landed) FROM days QUALIFY landed = max(landed) OVER (PARTITION BY site_id, event_date)
    ), transfer_events AS (
        SELECT * EXCLUDE (landed, event_date)
        FROM batches
        QUALIFY landed = max(landed) OVER (PARTITION BY site_id, event_date)
    )
    SELECT * FROM ({site_scorecard})
)
SELECT * FROM closed
