SELECT
    deployment_id, site_id, change_id, deployed_ts_utc,
    count(*) AS batches_failed,
    min(event_ts_utc) AS first_failed_ts
FROM site_deployments
JOIN transfer_events USING (site_id)
WHERE status = 'failed' AND epoch_us(event_ts_utc) - epoch_us(deployed_ts_utc) BETWEEN 0 AND 86400000000 - 1
GROUP BY ALL
