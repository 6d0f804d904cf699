WITH transfer_daily AS (SELECT * EXCLUDE (update_id) FROM daily_upsert), complete AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start
    FROM transfer_daily
    GROUP BY ALL
    HAVING count(DISTINCT event_date) = 7
)
SELECT
    site_id, week_start, records_received, wow_received_pct, delivery_rate_pct, valid_rate_pct,
    worst_daily_p95_seconds, batches_failed, batches_retried, flagged_days,
    baseline_delivery_pct, baseline_valid_pct, baseline_p95_s,
    if(flagged_days = 0, 'OK', 'REVIEW (' || flagged_days || ' flagged days)') AS status
FROM ({weekly_rollup})
JOIN ({site_baselines}) USING (site_id)
WHERE week_start = (SELECT max(week_start) FROM complete)
