SELECT *, (event_ts_utc AT TIME ZONE 'UTC')::DATE AS event_date
FROM transfer_events
WHERE site_id IS NOT NULL AND event_ts_utc IS NOT NULL
