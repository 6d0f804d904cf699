WITH reported AS (
    SELECT site_id, count(DISTINCT event_date) AS days_reported
    FROM transfer_daily
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    site_id,
    days_reported,
    coalesce(sum(days), 0)::BIGINT AS days_flagged,
    count(days) AS incidents,
    coalesce(max(days), 0) AS longest_incident_days,
    (days_reported - days_flagged) / days_reported * 100 AS healthy_pct,
    avg(days) AS mean_incident_days,
    (days_reported - days_flagged) / nullif(incidents, 0) AS healthy_days_per_incident
FROM reported
LEFT JOIN incident_windows USING (site_id)
GROUP BY site_id, days_reported
