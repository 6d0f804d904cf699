WITH transfer_daily AS (SELECT * EXCLUDE (update_id) FROM daily_upsert)
SELECT * FROM ({site_day_core})
