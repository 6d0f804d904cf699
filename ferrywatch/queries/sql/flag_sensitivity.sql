WITH dated AS (
    SELECT * FROM site_day_core WHERE site_id IS NOT NULL AND event_date IS NOT NULL
), valid_days AS (
    SELECT site_id, event_date FROM dated GROUP BY ALL HAVING NOT bool_or(flag_valid)
), strays AS (
    SELECT rule_fail_pct FROM rule_quality JOIN valid_days USING (site_id, event_date) WHERE rule_fail_pct > 1
)
SELECT
    count(*) FILTER (any_flag) AS flagged_days,
    count(*) FILTER (any_flag OR dq_rules_breaching > 0) AS flagged_with_rules,
    count(DISTINCT site_id) FILTER (NOT any_flag AND dq_rules_breaching > 0) AS sites_gaining,
    (SELECT count(*) FROM strays) AS stray_breaches,
    (SELECT max(rule_fail_pct) FROM strays) AS max_stray_pct
FROM dated
