WITH onsets AS (
    SELECT i.site_id, start_date, end_date, min(event_ts_utc) FILTER (status = 'failed') AS first_failed_ts
    FROM incident_windows i
    LEFT JOIN dated_events e ON e.site_id = i.site_id AND e.event_date BETWEEN i.start_date AND i.end_date
    GROUP BY ALL
), logged AS (
    SELECT DISTINCT change_id, change_ts_utc, scope, (change_ts_utc AT TIME ZONE 'UTC')::DATE AS change_date
    FROM change_log
)
SELECT
    site_id, start_date, end_date, change_id, change_ts_utc, scope, first_failed_ts,
    floor(epoch_us(change_ts_utc) / 1e6)::BIGINT - floor(epoch_us(first_failed_ts) / 1e6)::BIGINT AS offset_seconds
FROM onsets
LEFT JOIN logged ON scope IN (site_id, 'FLEET') AND change_date BETWEEN start_date AND end_date
