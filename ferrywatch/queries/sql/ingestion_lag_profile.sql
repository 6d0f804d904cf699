WITH lags AS (
    SELECT
        site_id,
        epoch_us(ingested_ts_utc) - epoch_us(event_ts_utc) AS micros,
        (sign(micros) * ceil(abs(micros) / 60e6))::BIGINT AS minutes
    FROM dated_events
    WHERE ingested_ts_utc IS NOT NULL
)
SELECT
    if(grouping(site_id) = 1, 'fleet', 'site') AS level,
    coalesce(site_id, 'ALL') AS site_id,
    count(*) AS row_count,
    count(*) FILTER (micros < 0) AS early_rows,
    count(*) FILTER (minutes > 1440) AS late_rows,
    list_sort(list(minutes))[(50 * count(*) + 99) // 100] AS p50_minutes,
    list_sort(list(minutes))[(95 * count(*) + 99) // 100] AS p95_minutes,
    list_sort(list(minutes))[(99 * count(*) + 99) // 100] AS p99_minutes,
    max(minutes) AS max_minutes
FROM lags
GROUP BY ROLLUP (lags.site_id)
HAVING count(*) > 0
