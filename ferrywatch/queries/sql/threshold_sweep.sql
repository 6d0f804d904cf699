WITH settings AS (
    SELECT *
    FROM unnest([0.5, 1.0, 2.0, 3.0]::DOUBLE[]) AS drops(drop_pp),
        unnest([1.25, 1.5, 2.0]::DOUBLE[]) AS ratios(latency_ratio),
        unnest([1, 2, 3]) AS alerts(retry_alert)
), flagged AS (
    SELECT DISTINCT settings.*, site_id, event_date
    FROM site_day_core, settings
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL AND (
        delivery_rate_pct < baseline_delivery_pct - drop_pp
        OR valid_rate_pct < baseline_valid_pct - drop_pp
        OR p95_latency_seconds > latency_ratio * baseline_p95_s
        OR batches_failed > 0
        OR max_retry_count >= retry_alert
    )
), islands AS (
    SELECT *, event_date - row_number() OVER in_order::INT AS island
    FROM flagged
    WINDOW in_order AS (PARTITION BY drop_pp, latency_ratio, retry_alert, site_id ORDER BY event_date)
), runs AS (
    SELECT drop_pp, latency_ratio, retry_alert, site_id, island, count(*) AS days FROM islands GROUP BY ALL
)
SELECT
    drop_pp,
    latency_ratio,
    retry_alert,
    coalesce(sum(days), 0)::BIGINT AS flagged_site_days,
    count(DISTINCT site_id) AS flagged_sites,
    count(days) AS incidents,
    count(*) FILTER (days >= 2) AS persistent_incidents
FROM settings
LEFT JOIN runs USING (drop_pp, latency_ratio, retry_alert)
GROUP BY ALL
