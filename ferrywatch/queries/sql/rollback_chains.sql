WITH RECURSIVE walk(deployment_id, visited, change_id, next_id) AS (
    SELECT deployment_id, [deployment_id], change_id, follows_deployment_id FROM site_deployments
    UNION ALL
    SELECT w.deployment_id, list_append(visited, d.deployment_id), d.change_id, d.follows_deployment_id
    FROM walk w
    JOIN site_deployments d ON d.deployment_id = w.next_id
    WHERE NOT list_contains(visited, next_id)
)
SELECT
    deployment_id,
    CASE WHEN next_id IS NULL THEN 'rooted' WHEN list_contains(visited, next_id) THEN 'cycle' ELSE 'broken' END
        AS chain_state,
    if(next_id IS NULL, visited[-1], NULL) AS root_deployment_id,
    if(next_id IS NULL, change_id, NULL) AS root_change_id,
    if(next_id IS NULL, len(visited) - 1, NULL)::INT AS depth
FROM walk
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY deployment_id)
