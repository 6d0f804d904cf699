SELECT
    file_id,
    cells[1]::TIMESTAMPTZ AS change_ts_utc,
    cells[2] AS change_id,
    cells[3] AS scope,
    cells[4] AS change_type,
    cells[5] AS description,
    cells[6] AS environment
FROM current_lines
WHERE extract_kind = 'changes'
