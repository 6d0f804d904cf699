SELECT
    site_id,
    event_ts_utc AS last_seen_ts,
    lead(event_ts_utc) OVER (PARTITION BY site_id ORDER BY event_ts_utc) AS resumed_ts
FROM dated_events
QUALIFY epoch_us(coalesce(resumed_ts, max(event_ts_utc) OVER ())) - epoch_us(last_seen_ts) > 86400000000
