SELECT
    site_id,
    event_date,
    unnest(['delivery_rate_pct', 'valid_rate_pct', 'p95_latency_seconds']) AS metric,
    unnest([delivery_rate_pct, valid_rate_pct, p95_latency_seconds::DOUBLE]) AS value,
    bool_or(any_flag) OVER (PARTITION BY site_id, event_date) AS in_incident,
    bool_or(any_flag) OVER (PARTITION BY event_date) AS in_any_incident
FROM site_day_core
WHERE site_id IS NOT NULL AND event_date IS NOT NULL
