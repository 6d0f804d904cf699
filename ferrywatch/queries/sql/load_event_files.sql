SELECT
    file_id,
    cells[1]::BIGINT AS transfer_id,
    cells[2]::TIMESTAMPTZ AS event_ts_utc,
    cells[3] AS site_id,
    cells[4] AS status,
    cells[5]::BIGINT AS retry_count,
    cells[6]::BIGINT AS duration_seconds,
    cells[7]::BIGINT AS record_count,
    (event_ts_utc AT TIME ZONE 'UTC')::DATE AS event_date
FROM current_lines
WHERE extract_kind = 'events'
