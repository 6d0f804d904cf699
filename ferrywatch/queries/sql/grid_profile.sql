SELECT
    source_table,
    count(keyed) AS row_count,
    count(*) FILTER (NOT keyed) AS keyless_rows,
    count(DISTINCT site_id) FILTER (keyed) AS sites,
    count(DISTINCT event_date) FILTER (keyed) AS dates,
    count(DISTINCT date_trunc('week', event_date)) FILTER (keyed) AS weeks,
    count(DISTINCT (site_id, event_date)) FILTER (keyed) AS site_days,
    min(event_date) FILTER (keyed) AS first_date,
    max(event_date) FILTER (keyed) AS last_date
FROM (VALUES ('transfer_daily'), ('transfer_events'), ('quality_results')) AS names(source_table)
LEFT JOIN (SELECT *, site_id IS NOT NULL AND event_date IS NOT NULL AS keyed FROM source_keys) USING (source_table)
GROUP BY ALL
