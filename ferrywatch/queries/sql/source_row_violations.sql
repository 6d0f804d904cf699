WITH verdicts AS (
    SELECT
        'transfer_daily' AS source_table, unnest([4, 5, 6]) AS check_id, event_date, site_id,
        NULL::BIGINT AS transfer_id, NULL::VARCHAR AS rule_id,
        unnest([
            records_received >= records_delivered AND records_delivered >= records_valid AND records_valid >= 0,
            list_count([records_received, records_delivered, records_valid, p95_latency_seconds]) = 4,
            p95_latency_seconds > 0
        ]) AS passes
    FROM transfer_daily
    UNION ALL
    SELECT
        'transfer_events', unnest([8, 9]), (event_ts_utc AT TIME ZONE 'UTC')::DATE, site_id, transfer_id, NULL,
        unnest([status IN ('success', 'failed'), retry_count >= 0])
    FROM transfer_events
    UNION ALL
    SELECT 'quality_results', 10, event_date, site_id, NULL, rule_id, records_failed <= records_evaluated
    FROM quality_results
)
SELECT * EXCLUDE (passes) FROM verdicts WHERE passes IS NOT TRUE
