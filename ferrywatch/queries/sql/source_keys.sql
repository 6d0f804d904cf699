SELECT 'transfer_daily' AS source_table, site_id, event_date FROM transfer_daily
UNION ALL
SELECT 'transfer_events', site_id, (event_ts_utc AT TIME ZONE 'UTC')::DATE FROM transfer_events
UNION ALL
SELECT 'quality_results', site_id, event_date FROM quality_results
