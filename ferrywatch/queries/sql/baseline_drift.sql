WITH lately AS (
    SELECT * FROM transfer_daily WHERE event_date >= (SELECT max(event_date) - 13 FROM transfer_daily)
), recent AS (
    WITH transfer_daily AS (SELECT * FROM lately) SELECT * FROM ({site_baselines})
), medians AS (
    SELECT
        site_id,
        unnest(['delivery', 'valid', 'latency']) AS metric,
        unnest([f.baseline_delivery_pct, f.baseline_valid_pct, f.baseline_p95_s]) AS reference_median,
        unnest([r.baseline_delivery_pct, r.baseline_valid_pct, r.baseline_p95_s]) AS recent_median
    FROM (SELECT DISTINCT site_id FROM transfer_daily WHERE site_id IS NOT NULL)
    LEFT JOIN frozen_baselines f USING (site_id)
    LEFT JOIN recent r USING (site_id)
)
SELECT
    *,
    if(metric = 'latency', recent_median > 1.5 * reference_median, recent_median < reference_median - 2.0) IS TRUE
        AS drifted
FROM medians
