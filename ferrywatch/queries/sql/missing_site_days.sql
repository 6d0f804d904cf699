WITH reported AS (
    SELECT site_id, event_date FROM transfer_daily WHERE site_id IS NOT NULL AND event_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM reported
), sites AS (
    SELECT site_id, min(event_date) AS first_date, max(event_date) AS last_date FROM reported GROUP BY ALL
)
SELECT
    event_date,
    site_id,
    CASE WHEN event_date < first_date THEN 'before_first' WHEN event_date > last_date THEN 'after_last' ELSE 'inside'
        END AS gap_kind,
    event_date NOT IN (SELECT event_date FROM reported) AS fleet_wide
FROM (SELECT * FROM calendar, sites)
ANTI JOIN reported USING (site_id, event_date)
