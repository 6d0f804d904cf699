WITH islands AS (
    SELECT *, event_date - dense_rank() OVER (PARTITION BY site_id ORDER BY event_date)::INT AS island
    FROM dated_events
    WHERE status = 'failed' OR retry_count >= 2
)
SELECT
    site_id,
    min(event_date) AS start_date,
    max(event_date) AS end_date,
    count(DISTINCT event_date) AS days,
    min(event_ts_utc) AS first_ts,
    count(*) AS troubled_batches,
    count(*) FILTER (status = 'failed') AS batches_failed
FROM islands
GROUP BY site_id, island
