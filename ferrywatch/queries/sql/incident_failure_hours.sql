SELECT
    i.site_id,
    start_date,
    hour(event_ts_utc AT TIME ZONE 'UTC')::INT AS hour_utc,
    count(*) AS batches,
    count(*) FILTER (status = 'failed') AS batches_failed,
    count(DISTINCT event_date) FILTER (status = 'failed') AS days_failed,
    days >= 2 AND days_failed = days AS recurring
FROM incident_windows i
JOIN dated_events e ON e.site_id = i.site_id AND e.event_date BETWEEN i.start_date AND i.end_date
GROUP BY i.site_id, start_date, days, hour_utc
HAVING batches_failed > 0
