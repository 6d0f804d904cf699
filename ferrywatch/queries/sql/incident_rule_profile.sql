WITH results AS (
    SELECT * FROM rule_quality WHERE event_date IS NOT NULL AND rule_id IS NOT NULL AND rule_fail_pct IS NOT NULL
), normal AS (
    SELECT site_id, rule_id, (quantile_disc(rule_fail_pct, 0.5) - quantile_disc(-rule_fail_pct, 0.5)) / 2
        AS normal_fail_pct
    FROM results
    ANTI JOIN flagged_site_days USING (site_id, event_date)
    GROUP BY ALL
), peaks AS (
    SELECT
        i.site_id,
        start_date,
        rule_id,
        max(rule_fail_pct) AS peak_fail_pct,
        first(event_date ORDER BY rule_fail_pct DESC, event_date) AS peak_date,
        count(DISTINCT event_date) FILTER (rule_fail_pct > 1) AS breach_days
    FROM incident_windows i
    JOIN results r ON r.site_id = i.site_id AND r.event_date BETWEEN i.start_date AND i.end_date
    GROUP BY ALL
)
SELECT *, peak_fail_pct / nullif(normal_fail_pct, 0) AS peak_ratio
FROM peaks
LEFT JOIN normal USING (site_id, rule_id)
