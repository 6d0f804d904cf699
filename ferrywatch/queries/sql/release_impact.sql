WITH rollouts AS (
    SELECT change_id, site_id, (min(deployed_ts_utc) AT TIME ZONE 'UTC')::DATE AS rollout_date
    FROM site_deployments
    WHERE deploy_kind = 'rollout' AND site_id IS NOT NULL AND deployed_ts_utc IS NOT NULL
    GROUP BY ALL
), outcomes AS (
    SELECT
        change_id,
        site_id,
        count(*) FILTER (event_date - rollout_date BETWEEN -3 AND -1) > 0 AS was_flagged,
        count(*) FILTER (event_date - rollout_date BETWEEN 0 AND 2) > 0 AS got_flagged
    FROM rollouts
    LEFT JOIN flagged_site_days USING (site_id)
    GROUP BY ALL
)
SELECT
    change_id,
    count(site_id) AS sites_reached,
    count(*) FILTER (was_flagged) AS sites_flagged_before,
    count(*) FILTER (got_flagged) AS sites_flagged_after,
    count(*) FILTER (got_flagged AND NOT was_flagged) AS sites_newly_flagged
FROM (SELECT DISTINCT change_id FROM change_log WHERE scope = 'FLEET' AND change_id IS NOT NULL)
LEFT JOIN outcomes USING (change_id)
GROUP BY ALL
