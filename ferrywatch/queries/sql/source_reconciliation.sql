WITH compared AS (
    SELECT site_id, 'events' AS population, sum(record_count)::BIGINT / volume AS ratio
    FROM dated_events
    JOIN site_day_volumes USING (site_id, event_date)
    WHERE volume > 0
    GROUP BY site_id, event_date, volume
    UNION ALL
    SELECT site_id, 'rules', records_evaluated / volume
    FROM quality_results
    JOIN site_day_volumes USING (site_id, event_date)
    WHERE volume > 0
)
SELECT
    site_id,
    population,
    count(*) AS ratios,
    min(ratio) AS min_ratio,
    (quantile_disc(ratio, 0.5) - quantile_disc(-ratio, 0.5)) / 2 AS median_ratio,
    max(ratio) AS max_ratio
FROM compared
WHERE ratio IS NOT NULL
GROUP BY ALL
