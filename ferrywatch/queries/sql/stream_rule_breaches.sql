SELECT
    event_date,
    rule_id,
    count(*) AS results,
    count(DISTINCT site_id) FILTER (rule_fail_pct > 1) AS sites_breaching,
    max(rule_fail_pct) AS worst_fail_pct,
    round_even(sum(records_failed) / nullif(sum(records_evaluated), 0) * 100 * 1000, 0) / 1000 + 0.0
        AS pooled_fail_pct
FROM rule_quality
WHERE event_date IS NOT NULL AND site_id IS NOT NULL AND rule_id IS NOT NULL AND rule_fail_pct IS NOT NULL
GROUP BY ALL
