SELECT *
FROM transfer_events
WHERE transfer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transfer_id
    ORDER BY
        ingested_ts_utc DESC NULLS LAST, retry_count DESC NULLS LAST, event_ts_utc DESC NULLS LAST,
        site_id DESC NULLS LAST, status DESC NULLS LAST, duration_seconds DESC NULLS LAST,
        record_count DESC NULLS LAST, latency_seconds DESC NULLS LAST, retry_reason DESC NULLS LAST,
        error_text DESC NULLS LAST
) = 1
