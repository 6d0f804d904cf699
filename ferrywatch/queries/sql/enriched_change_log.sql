WITH steps AS (
    SELECT
        *,
        lag(deploy_kind, 1, 'rollback') OVER in_order = 'rollback' AS was_off,
        deploy_kind = 'rollback' AS turns_off
    FROM site_deployments
    WHERE site_id IS NOT NULL AND change_id IS NOT NULL AND deployed_ts_utc IS NOT NULL
        AND deploy_kind IN ('rollout', 'redeploy', 'rollback')
    WINDOW in_order AS (PARTITION BY site_id, change_id ORDER BY deployed_ts_utc, deployment_id)
), periods AS (
    SELECT
        change_id,
        site_id,
        deployment_id,
        deployed_ts_utc AS live_from_ts,
        lead(deployment_id) OVER in_order AS rollback_id,
        lead(deployed_ts_utc) OVER in_order AS live_until_ts
    FROM steps
    WHERE was_off <> turns_off
    WINDOW in_order AS (PARTITION BY site_id, change_id ORDER BY deployed_ts_utc, deployment_id)
    QUALIFY was_off
), entries AS (
    SELECT change_id, change_ts_utc, scope, change_type
    FROM change_log
    WHERE change_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_ts_utc, scope, change_type) = 1
)
SELECT * FROM entries FULL JOIN periods USING (change_id)
