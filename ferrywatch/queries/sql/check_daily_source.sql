WITH counted(check_id, violations) AS (
    SELECT 1, count(*) - count(DISTINCT (event_date, site_id)) FROM transfer_daily
    UNION ALL
    SELECT 2, abs(count(*) - count(DISTINCT event_date) * count(DISTINCT site_id)) FROM transfer_daily
    UNION ALL
    SELECT 3, (isodow(min(event_date)) IS DISTINCT FROM 1)::INT + (isodow(max(event_date)) IS DISTINCT FROM 7)::INT
        + (count(DISTINCT event_date) % 7 <> 0)::INT
    FROM transfer_daily
    UNION ALL
    SELECT id, (SELECT count(*) FROM source_row_violations WHERE check_id = id) FROM (VALUES (4), (5), (6)) ids(id)
)
SELECT check_id, check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations::BIGINT AS violations, protects
FROM counted
JOIN (VALUES
    (1, 'daily_unique_grain', 'Volumes: a site-day that appears twice is summed twice.'),
    (2, 'daily_complete_grid', 'Trends: a missing site-day looks like a fall in volume.'),
    (3, 'daily_whole_weeks', 'Weekly totals: a partial week cannot be set against a full one.'),
    (4, 'daily_funnel_order', 'Both rates: they are shares only while each stage is no larger than the one before.'),
    (5, 'daily_kpis_present', 'Sums and baselines: they skip a missing figure without a trace.'),
    (6, 'daily_latency_positive', 'Latency baselines: no real transfer takes zero seconds or less.')
) AS described(check_id, check_name, protects) USING (check_id)
