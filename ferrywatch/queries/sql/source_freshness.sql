WITH latest AS (
    SELECT site_id, source_table, max(event_date) AS last_date
    FROM source_keys
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
), feeds AS (
    SELECT DISTINCT site_id, names.source_table, (SELECT max(last_date) FROM latest) AS as_of_date
    FROM latest, (VALUES ('transfer_daily'), ('transfer_events'), ('quality_results')) AS names(source_table)
)
SELECT
    *,
    as_of_date - last_date AS lag_days,
    CASE WHEN last_date IS NULL THEN 'missing' WHEN lag_days > 1 THEN 'stale' ELSE 'fresh' END AS freshness
FROM feeds
LEFT JOIN latest USING (site_id, source_table)
