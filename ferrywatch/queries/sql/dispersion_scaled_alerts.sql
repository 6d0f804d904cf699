WITH severities AS (
    SELECT
        site_id,
        event_date,
        unnest(['delivery', 'valid', 'latency']) AS metric,
        unnest([max(-delivery_sigmas), max(-valid_sigmas), max(latency_sigmas)]) AS severity
    FROM sigma_deviation
    GROUP BY site_id, event_date
), fixed AS (
    SELECT
        site_id,
        event_date,
        unnest(['delivery', 'valid', 'latency']) AS metric,
        unnest([bool_or(flag_delivery), bool_or(flag_valid), bool_or(flag_latency)]) AS flagged
    FROM site_day_core
    GROUP BY site_id, event_date
), islands AS (
    SELECT *, event_date - row_number() OVER (PARTITION BY site_id, metric ORDER BY event_date)::INT AS island
    FROM severities
    JOIN fixed USING (site_id, event_date, metric)
    WHERE severity >= 6
)
SELECT
    site_id,
    metric,
    min(event_date) AS start_date,
    max(event_date) AS end_date,
    count(*) AS days,
    max(severity) AS peak_sigmas,
    count(*) FILTER (flagged) AS fixed_flag_days
FROM islands
GROUP BY site_id, metric, island
HAVING days >= 2
