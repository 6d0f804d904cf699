SELECT
    file_id,
    cells[1]::DATE AS event_date,
    cells[2] AS site_id,
    cells[3] AS rule_id,
    cells[4]::BIGINT AS records_evaluated,
    cells[5]::BIGINT AS records_failed
FROM current_lines
WHERE extract_kind = 'quality'
