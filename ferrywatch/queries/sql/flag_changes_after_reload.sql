WITH no_updates AS (
    SELECT * FROM daily_updates WHERE false
), earlier AS (
    WITH daily_updates AS (SELECT * FROM no_updates) SELECT * FROM ({incremental_core_refresh})
), restated AS (
    SELECT DISTINCT event_date, site_id, true AS has_update FROM daily_updates
)
SELECT
    event_date,
    site_id,
    if(later.any_flag, 'raised', 'cleared') AS flag_change,
    CASE WHEN earlier.any_flag IS NULL THEN 'new_day' WHEN has_update THEN 'restated' ELSE 'baseline_moved' END
        AS cause
FROM incremental_core_refresh later
LEFT JOIN earlier USING (event_date, site_id)
LEFT JOIN restated USING (event_date, site_id)
WHERE later.any_flag <> coalesce(earlier.any_flag, false)
