WITH islands AS (
    SELECT *, event_date - row_number() OVER (PARTITION BY site_id ORDER BY event_date)::INT AS island
    FROM flagged_site_days
), spans AS (
    SELECT site_id, min(event_date) AS start_date, max(event_date) AS end_date, count(*) AS days
    FROM islands
    GROUP BY site_id, island
)
SELECT
    i.*,
    concat_ws(
        ',',
        if(bool_or(flag_delivery), 'delivery', NULL),
        if(bool_or(flag_valid), 'data quality', NULL),
        if(bool_or(flag_latency), 'latency', NULL),
        if(bool_or(flag_retry), 'retries', NULL)
    ) AS dimensions,
    if(end_date < (SELECT max(event_date) FROM transfer_daily), end_date + 1, NULL) AS recovered_date
FROM spans i
JOIN flagged_days f ON f.site_id = i.site_id AND f.event_date BETWEEN i.start_date AND i.end_date
GROUP BY i.site_id, start_date, end_date, days
