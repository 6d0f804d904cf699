WITH marts AS (
    SELECT 'batch_reliability' AS mart, event_date, site_id FROM batch_reliability
    UNION ALL
    SELECT 'quality_day_summary', event_date, site_id FROM quality_day_summary
    UNION ALL
    SELECT 'rule_quality', event_date, site_id FROM rule_quality
), names(mart) AS (
    VALUES ('batch_reliability'), ('quality_day_summary'), ('rule_quality')
), matched AS (
    SELECT mart, (
        SELECT count(*) FROM marts m WHERE m.mart = n.mart AND m.event_date = d.event_date AND m.site_id = d.site_id
    ) AS matches
    FROM transfer_daily d, names n
)
SELECT
    mart,
    count(matches) AS daily_rows,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS joined_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    if(joined_rows = daily_rows, 'OK', 'ABORT') AS verdict
FROM names
LEFT JOIN matched USING (mart)
GROUP BY mart
