SELECT
    'site_day_core' AS model,
    count(*) AS row_count,
    count(DISTINCT site_id) AS site_count,
    coalesce(sum(records_received), 0)::BIGINT AS control_total
FROM site_day_core
UNION ALL
SELECT 'batch_reliability', count(*), count(DISTINCT site_id), coalesce(sum(batches_total), 0)::BIGINT
FROM batch_reliability
UNION ALL
SELECT 'rule_quality', count(*), count(DISTINCT site_id), coalesce(sum(records_failed), 0)::BIGINT
FROM rule_quality
UNION ALL
SELECT 'weekly_rollup', count(*), count(DISTINCT site_id), coalesce(sum(records_received), 0)::BIGINT
FROM weekly_rollup
UNION ALL
SELECT 'flagged_days', count(*), count(DISTINCT site_id), coalesce(sum(records_received), 0)::BIGINT
FROM flagged_days
