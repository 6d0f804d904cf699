SELECT
    event_date,
    site_id,
    count(transfer_id) AS batches_total,
    count(*) FILTER (status = 'failed') AS batches_failed,
    count(*) FILTER (retry_count > 0) AS batches_retried,
    max(retry_count) AS max_retry_count,
    max(duration_seconds) AS max_batch_duration_s
FROM dated_events
GROUP BY ALL
