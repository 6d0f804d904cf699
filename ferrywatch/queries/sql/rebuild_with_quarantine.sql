WITH sound_days AS (
    SELECT DISTINCT * FROM transfer_daily
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL AND p95_latency_seconds > 0
        AND records_received >= records_delivered AND records_delivered >= records_valid AND records_valid >= 0
), sound_events AS (
    SELECT DISTINCT * FROM transfer_events
    WHERE site_id IS NOT NULL AND event_ts_utc IS NOT NULL AND status IN ('success', 'failed') AND retry_count >= 0
)
SELECT * FROM (
    WITH
        transfer_daily AS (SELECT * FROM sound_days QUALIFY count(*) OVER (PARTITION BY event_date, site_id) = 1),
        transfer_events AS (SELECT * FROM sound_events)
    SELECT * FROM ({weekly_rollup})
)
