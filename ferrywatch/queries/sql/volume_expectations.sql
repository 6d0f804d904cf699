WITH normal AS (
    SELECT site_id, isodow(event_date) AS weekday, avg(volume) AS expectation
    FROM site_day_volumes
    ANTI JOIN flagged_site_days USING (site_id, event_date)
    GROUP BY ALL
)
SELECT v.*, expectation
FROM site_day_volumes v
JOIN normal n ON n.site_id = v.site_id AND n.weekday = isodow(v.event_date)
