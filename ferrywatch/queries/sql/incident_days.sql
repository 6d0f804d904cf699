SELECT
    i.site_id,
    start_date,
    event_date,
    bool_or(flag_delivery) AS flag_delivery,
    bool_or(flag_valid) AS flag_valid,
    bool_or(flag_latency) AS flag_latency,
    bool_or(flag_retry) AS flag_retry
FROM incident_windows i
JOIN site_day_core c ON c.site_id = i.site_id AND c.event_date BETWEEN i.start_date AND i.end_date
GROUP BY ALL
