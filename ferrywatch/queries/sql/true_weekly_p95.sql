SELECT
    if(grouping(site_id) = 1, 'fleet', 'site') AS level,
    coalesce(site_id, 'ALL') AS site_id,
    date_trunc('week', event_date)::DATE AS week_start,
    count(*) AS batches,
    list_sort(list(latency_seconds))[(95 * count(*) + 99) // 100] AS p95_seconds
FROM dated_events e
WHERE latency_seconds > 0
GROUP BY week_start, ROLLUP (e.site_id)
