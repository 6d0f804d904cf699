WITH compared AS (
    SELECT *, max(rule_fail_pct) OVER (PARTITION BY event_date, site_id) AS worst
    FROM rule_quality
    WHERE event_date IS NOT NULL AND site_id IS NOT NULL
)
SELECT
    event_date,
    site_id,
    max(worst) AS dq_worst_rule_fail_pct,
    count(*) FILTER (rule_fail_pct > 1) AS dq_rules_breaching,
    min(rule_id) FILTER (rule_fail_pct = worst) AS dq_worst_rule_id,
    coalesce(string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) FILTER (rule_fail_pct > 1), '')
        AS dq_breaching_rule_ids
FROM compared
GROUP BY ALL
