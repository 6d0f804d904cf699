SELECT
    file_id,
    file_name,
    extract_kind,
    superseded,
    count(*) - 1 AS data_lines,
    count(*) FILTER (accepted) AS accepted_lines,
    data_lines - accepted_lines AS rejected_lines,
    coalesce(first(array_to_string([name FOR name IN names IF list_position(header, name) IS NULL], ',')), '')
        AS missing_columns
FROM landed_lines
GROUP BY file_id, file_name, extract_kind, superseded
