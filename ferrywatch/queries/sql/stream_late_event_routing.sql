WITH batches AS (
    SELECT
        event_date,
        site_id,
        epoch_us(min(ingested_ts_utc)) - epoch_us(event_ts_utc) > 86400000000 AS late,
        count(*) AS deliveries
    FROM dated_events
    WHERE transfer_id IS NOT NULL AND ingested_ts_utc IS NOT NULL
    GROUP BY transfer_id, site_id, event_ts_utc, event_date
)
SELECT
    event_date,
    site_id,
    count(*) FILTER (NOT late) AS on_time_batches,
    count(*) FILTER (late) AS late_batches,
    (sum(deliveries) - count(*))::BIGINT AS repeats_dropped
FROM batches
GROUP BY ALL
