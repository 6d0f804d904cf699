WITH counted AS (
    SELECT *, count(*) FILTER (days = 1) OVER (PARTITION BY site_id ORDER BY start_date) AS blips_so_far
    FROM incident_windows
)
SELECT
    * EXCLUDE (blips_so_far),
    start_date + 1 AS alert_date,
    blips_so_far - lag(blips_so_far, 1, 0) OVER (PARTITION BY site_id ORDER BY start_date) AS blips_before
FROM counted
WHERE days >= 2
