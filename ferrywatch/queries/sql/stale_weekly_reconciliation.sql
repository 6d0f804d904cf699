SELECT
    site_id,
    week_start,
    CASE WHEN c.site_id IS NULL THEN 'published_only' WHEN p.site_id IS NULL THEN 'current_only' ELSE 'both' END
        AS side,
    p.records_received AS published_received,
    p.records_delivered AS published_delivered,
    p.records_valid AS published_valid,
    c.records_received AS current_received,
    c.records_delivered AS current_delivered,
    c.records_valid AS current_valid,
    c.days_reported AS current_days
FROM weekly_rollup p
FULL JOIN stream_daily_upsert c USING (site_id, week_start)
WHERE (published_received, published_delivered, published_valid)
    IS DISTINCT FROM (current_received, current_delivered, current_valid)
