WITH deviations AS (
    SELECT
        unnest(['delivery', 'valid', 'latency']) AS metric,
        unnest([
            delivery_rate_pct - baseline_delivery_pct,
            valid_rate_pct - baseline_valid_pct,
            p95_latency_seconds / nullif(baseline_p95_s, 0)
        ]) AS deviation
    FROM site_day_core
    WHERE NOT any_flag
)
SELECT
    metric,
    count(deviation) AS observations,
    if(count(DISTINCT deviation) > 1, stddev_samp(deviation), NULL) AS sigma,
    max(if(metric = 'latency', deviation, abs(deviation))) AS worst_deviation,
    allowance / sigma AS threshold_sigmas
FROM (VALUES ('delivery', 2.0), ('valid', 2.0), ('latency', 0.5)) AS metrics(metric, allowance)
LEFT JOIN deviations USING (metric)
GROUP BY metric, allowance
