WITH rated AS (
    SELECT DISTINCT
        update_id,
        event_date,
        site_id,
        round_even(records_delivered / nullif(records_received, 0) * 100 * 100, 0) / 100 + 0.0 AS delivery_rate_pct,
        round_even(records_valid / nullif(records_delivered, 0) * 100 * 100, 0) / 100 + 0.0 AS valid_rate_pct,
        p95_latency_seconds
    FROM daily_updates
    WHERE event_date IS NOT NULL
)
SELECT
    rated.*,
    coalesce(delivery_rate_pct < baseline_delivery_pct - 2.0, false) AS flag_delivery,
    coalesce(valid_rate_pct < baseline_valid_pct - 2.0, false) AS flag_valid,
    coalesce(p95_latency_seconds > 1.5 * baseline_p95_s, false) AS flag_latency
FROM rated
JOIN frozen_baselines USING (site_id)
WHERE flag_delivery OR flag_valid OR flag_latency
