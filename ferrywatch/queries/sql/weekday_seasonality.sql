WITH means AS (
    SELECT
        if(grouping(site_id) = 1, 'fleet', 'site') AS level,
        coalesce(site_id, 'ALL') AS site_id,
        (isodow(event_date) - 1)::INT AS weekday,
        count(*) AS observations,
        avg(records_received) AS mean_received
    FROM transfer_daily d
    WHERE d.site_id IS NOT NULL AND event_date IS NOT NULL AND records_received IS NOT NULL
    GROUP BY weekday, ROLLUP (d.site_id)
)
SELECT m.*, m.mean_received / nullif(monday.mean_received, 0) AS ratio_to_monday
FROM means m
LEFT JOIN (SELECT * FROM means WHERE weekday = 0) monday USING (level, site_id)
