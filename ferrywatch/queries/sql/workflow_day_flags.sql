WITH rated AS (
    SELECT * FROM funnel_rates WHERE event_date IS NOT NULL AND site_id IS NOT NULL AND workflow IS NOT NULL
), baselines AS (
    SELECT
        site_id,
        workflow,
        round_even(
            (quantile_disc(delivery_rate_pct, 0.5) - quantile_disc(-delivery_rate_pct, 0.5)) / 2 * 100, 0
        ) / 100 + 0.0 AS baseline_delivery_pct,
        round_even(
            (quantile_disc(valid_rate_pct, 0.5) - quantile_disc(-valid_rate_pct, 0.5)) / 2 * 100, 0
        ) / 100 + 0.0 AS baseline_valid_pct,
        round_even(
            (quantile_disc(p95_latency_seconds, 0.5) - quantile_disc(-p95_latency_seconds, 0.5)) / 2 * 100, 0
        ) / 100 + 0.0 AS baseline_p95_s
    FROM rated
    GROUP BY ALL
)
SELECT
    event_date, site_id, workflow, delivery_rate_pct, valid_rate_pct, p95_latency_seconds,
    baseline_delivery_pct, baseline_valid_pct, baseline_p95_s,
    coalesce(delivery_rate_pct < baseline_delivery_pct - 2.0, false) AS flag_delivery,
    coalesce(valid_rate_pct < baseline_valid_pct - 2.0, false) AS flag_valid,
    coalesce(p95_latency_seconds > 1.5 * baseline_p95_s, false) AS flag_latency,
    coalesce(batches_failed > 0 OR max_retry_count >= 2, false) AS flag_retry,
    flag_delivery OR flag_valid OR flag_latency OR flag_retry AS any_flag
FROM rated
JOIN baselines USING (site_id, workflow)
LEFT JOIN batch_reliability USING (event_date, site_id)
