SELECT
    event_date, site_id, delivery_rate_pct, valid_rate_pct, p95_latency_seconds,
    baseline_delivery_pct, baseline_valid_pct, baseline_p95_s,
    coalesce(delivery_rate_pct < baseline_delivery_pct - 2.0, false) AS flag_delivery,
    coalesce(valid_rate_pct < baseline_valid_pct - 2.0, false) AS flag_valid,
    coalesce(p95_latency_seconds > 1.5 * baseline_p95_s, false) AS flag_latency,
    coalesce(batches_failed > 0 OR max_retry_count >= 2, false) AS flag_retry,
    flag_delivery OR flag_valid OR flag_latency OR flag_retry AS any_flag
FROM funnel_rates
LEFT JOIN frozen_baselines USING (site_id)
LEFT JOIN batch_reliability USING (event_date, site_id)
WHERE site_id IS NOT NULL AND event_date >= DATE '2025-12-01'
