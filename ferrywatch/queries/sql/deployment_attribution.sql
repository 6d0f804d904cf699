WITH onsets AS (
    SELECT
        i.site_id,
        start_date,
        coalesce(min(event_ts_utc), (start_date + 1)::TIMESTAMP AT TIME ZONE 'UTC') AS onset_ts
    FROM incident_windows i
    LEFT JOIN dated_events e
        ON e.site_id = i.site_id AND e.event_date = i.start_date AND (status = 'failed' OR retry_count >= 2)
    GROUP BY i.site_id, start_date
)
SELECT
    o.*, deployment_id, change_id, deploy_kind, deployed_ts_utc,
    floor(epoch_us(onset_ts) / 1e6)::BIGINT - floor(epoch_us(deployed_ts_utc) / 1e6)::BIGINT AS lead_seconds
FROM onsets o
LEFT JOIN site_deployments d ON d.site_id = o.site_id AND deployed_ts_utc <= onset_ts
QUALIFY row_number() OVER (PARTITION BY o.site_id, start_date ORDER BY deployed_ts_utc DESC, deployment_id DESC) = 1
