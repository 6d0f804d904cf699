SELECT
    i.site_id,
    start_date,
    count(volume) AS days_compared,
    coalesce(sum(volume), 0)::BIGINT AS records_received,
    coalesce(sum(expectation), 0) AS expected_received,
    round(expected_received - records_received, 4) + 0.0 AS shortfall,
    shortfall / nullif(expected_received, 0) * 100 AS shortfall_pct
FROM incident_windows i
LEFT JOIN volume_expectations v ON v.site_id = i.site_id AND v.event_date BETWEEN i.start_date AND i.end_date
GROUP BY i.site_id, start_date
