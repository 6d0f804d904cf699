WITH weeks AS (
    SELECT
        site_id,
        date_trunc('week', event_date)::DATE AS week_start,
        coalesce(sum(records_received), 0)::BIGINT AS records_received,
        coalesce(sum(records_delivered), 0)::BIGINT AS records_delivered,
        coalesce(sum(records_valid), 0)::BIGINT AS records_valid,
        max(p95_latency_seconds) AS worst_daily_p95_seconds,
        median(p95_latency_seconds) AS median_daily_p95_seconds,
        coalesce(sum(batches_failed), 0)::BIGINT AS batches_failed,
        coalesce(sum(batches_retried), 0)::BIGINT AS batches_retried,
        count(*) FILTER (any_flag) AS flagged_days
    FROM site_day_core
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    site_id, week_start, records_received, records_delivered, records_valid,
    round_even((records_received / nullif(lag(records_received) OVER in_order, 0) - 1) * 100 * 10, 0) / 10 + 0.0
        AS wow_received_pct,
    coalesce(abs(wow_received_pct) > 15, false) AS flag_volume_swing,
    round_even(records_delivered / nullif(records_received, 0) * 100 * 100, 0) / 100 + 0.0 AS delivery_rate_pct,
    round_even(records_valid / nullif(records_delivered, 0) * 100 * 100, 0) / 100 + 0.0 AS valid_rate_pct,
    worst_daily_p95_seconds, median_daily_p95_seconds, batches_failed, batches_retried, flagged_days
FROM weeks
WINDOW in_order AS (PARTITION BY site_id ORDER BY week_start)
