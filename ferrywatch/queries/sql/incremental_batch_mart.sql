WITH loads AS (
    SELECT
        event_date,
        site_id,
        CASE
            WHEN ingested_ts_utc < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 1
            WHEN ingested_ts_utc < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 2
            ELSE 3
        END AS load_number
    FROM dated_events
), ranges AS (
    SELECT event_date, site_id, min(load_number) AS first_load, max(load_number) AS last_load FROM loads GROUP BY ALL
)
SELECT * FROM batch_reliability JOIN ranges USING (event_date, site_id)
