WITH dated AS (
    SELECT * FROM site_day_core WHERE site_id IS NOT NULL AND event_date IS NOT NULL
), sigmas AS (
    SELECT
        site_id,
        if(count(DISTINCT delivery_rate_pct) > 1, stddev_samp(delivery_rate_pct), NULL) AS delivery,
        if(count(DISTINCT valid_rate_pct) > 1, stddev_samp(valid_rate_pct), NULL) AS valid,
        if(count(DISTINCT p95_latency_seconds) > 1, stddev_samp(p95_latency_seconds), NULL) AS latency
    FROM dated
    WHERE NOT any_flag
    GROUP BY ALL
)
SELECT
    event_date,
    site_id,
    (delivery_rate_pct - baseline_delivery_pct) / delivery AS delivery_sigmas,
    (valid_rate_pct - baseline_valid_pct) / valid AS valid_sigmas,
    (p95_latency_seconds - baseline_p95_s) / latency AS latency_sigmas,
    any_flag,
    coalesce(
        delivery_sigmas <= -6 AND NOT flag_delivery
        OR valid_sigmas <= -6 AND NOT flag_valid
        OR latency_sigmas >= 6 AND NOT flag_latency,
        false
    ) AS missed
FROM dated
LEFT JOIN sigmas USING (site_id)
