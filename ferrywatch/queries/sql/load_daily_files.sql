SELECT
    file_id,
    cells[1]::DATE AS event_date,
    cells[2] AS site_id,
    cells[3] AS workflow,
    cells[4]::BIGINT AS records_received,
    cells[5]::BIGINT AS records_delivered,
    cells[6]::BIGINT AS records_valid,
    cells[7]::BIGINT AS p95_latency_seconds,
    cells[8]::BIGINT AS bytes_per_record
FROM current_lines
WHERE extract_kind = 'daily'
