SELECT DISTINCT site_id, event_date FROM flagged_days WHERE site_id IS NOT NULL AND event_date IS NOT NULL
