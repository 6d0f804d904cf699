SELECT
    event_date,
    site_id,
    count(*) FILTER (source_table = 'transfer_daily') AS daily_rows,
    count(*) FILTER (source_table = 'transfer_events') AS event_rows,
    count(*) FILTER (source_table = 'quality_results') AS quality_rows
FROM source_keys
WHERE site_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT source_table) < 3
