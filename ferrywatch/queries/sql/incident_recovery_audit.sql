WITH reported AS (
    SELECT site_id, event_date, NOT bool_or(any_flag) AS clean FROM site_day_core GROUP BY ALL
)
SELECT
    i.site_id,
    start_date,
    end_date,
    min(event_date) FILTER (clean) AS first_clean_date,
    first_clean_date - start_date AS days_to_clean,
    CASE
        WHEN recovered_date IS NULL THEN 'open'
        WHEN first_clean_date = recovered_date THEN 'confirmed'
        WHEN count(event_date) = 0 THEN 'silent'
        ELSE 'gap'
    END AS recovery_state
FROM incident_windows i
LEFT JOIN reported r ON r.site_id = i.site_id AND r.event_date > i.end_date
GROUP BY i.site_id, start_date, end_date, recovered_date
