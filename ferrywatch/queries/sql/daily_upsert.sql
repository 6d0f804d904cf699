SELECT * EXCLUDE (loaded_ts_utc)
FROM (SELECT * FROM transfer_daily UNION ALL BY NAME SELECT * FROM daily_updates)
WHERE event_date IS NOT NULL AND site_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_date, site_id
    ORDER BY
        loaded_ts_utc DESC NULLS LAST, update_id DESC NULLS LAST, records_received DESC NULLS LAST,
        records_delivered DESC NULLS LAST, records_valid DESC NULLS LAST, p95_latency_seconds DESC NULLS LAST,
        bytes_per_record DESC NULLS LAST, workflow DESC NULLS LAST
) = 1
