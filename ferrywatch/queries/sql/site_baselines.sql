-- The median is spelled out as half the sum of the two middle values; interpolating differs in the last bit.
SELECT
    site_id,
    round_even(
        (quantile_disc(delivery_rate_pct, 0.5) - quantile_disc(-delivery_rate_pct, 0.5)) / 2 * 100, 0
    ) / 100 + 0.0 AS baseline_delivery_pct,
    round_even(
        (quantile_disc(valid_rate_pct, 0.5) - quantile_disc(-valid_rate_pct, 0.5)) / 2 * 100, 0
    ) / 100 + 0.0 AS baseline_valid_pct,
    round_even(
        (quantile_disc(p95_latency_seconds, 0.5) - quantile_disc(-p95_latency_seconds, 0.5)) / 2 * 100, 0
    ) / 100 + 0.0 AS baseline_p95_s
FROM funnel_rates
WHERE site_id IS NOT NULL
GROUP BY ALL
