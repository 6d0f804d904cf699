WITH compared AS (
    SELECT
        event_date,
        site_id,
        sum(record_count)::BIGINT AS event_records,
        volume AS records_received,
        event_records / volume AS ratio
    FROM dated_events
    JOIN site_day_volumes USING (site_id, event_date)
    WHERE volume > 0 AND record_count IS NOT NULL
    GROUP BY site_id, event_date, volume
), usual AS (
    SELECT site_id, (quantile_disc(ratio, 0.5) - quantile_disc(-ratio, 0.5)) / 2 AS median_ratio
    FROM compared
    GROUP BY ALL
)
SELECT *, if(ratio > 1.5 * median_ratio, 'high', 'low') AS direction
FROM compared
JOIN usual USING (site_id)
WHERE ratio > 1.5 * median_ratio OR 1.5 * ratio < median_ratio
