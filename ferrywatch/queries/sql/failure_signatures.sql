WITH failures AS (
    SELECT
        *,
        [trim(line, ' ') FOR line IN regexp_split_to_array(regexp_replace(error_text, '[0-9]+', '#', 'g'), '[\r\n]')]
            AS lines,
        array_to_string([line FOR line, n IN lines IF line <> '' AND list_position(lines, line) = n], ' | ') AS message
    FROM transfer_events
    WHERE status = 'failed'
)
SELECT
    coalesce(nullif(message, ''), '(no message)') AS signature,
    count(*) AS batches_failed,
    count(DISTINCT site_id) AS sites,
    min(event_ts_utc) AS first_seen_ts,
    max(event_ts_utc) AS last_seen_ts
FROM failures
GROUP BY ALL
