SELECT
    i.site_id,
    start_date,
    recovered_date,
    r.deployment_id AS rollback_id,
    r.deployed_ts_utc AS rollback_ts,
    undone.change_id AS undone_change_id,
    undone.deployed_ts_utc AS undone_ts,
    coalesce((undone_ts AT TIME ZONE 'UTC')::DATE IN (start_date, start_date - 1), false) AS brackets_incident
FROM incident_windows i
LEFT JOIN site_deployments r
    ON r.site_id = i.site_id
    AND r.deploy_kind = 'rollback'
    AND (r.deployed_ts_utc AT TIME ZONE 'UTC')::DATE BETWEEN end_date AND recovered_date
LEFT JOIN site_deployments undone ON undone.deployment_id = r.follows_deployment_id
WHERE recovered_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.site_id, start_date ORDER BY rollback_ts, rollback_id) = 1
