SELECT
    i.site_id,
    i.start_date,
    shortfall,
    count(volume) AS days_observed,
    round(sum(volume - expectation), 4) + 0.0 AS surplus,
    surplus / shortfall * 100 AS caught_up_pct
FROM incident_windows i
JOIN volume_shortfall s ON s.site_id = i.site_id AND s.start_date = i.start_date
LEFT JOIN volume_expectations v ON v.site_id = i.site_id AND v.event_date BETWEEN end_date + 1 AND end_date + 7
WHERE shortfall_pct > 15
GROUP BY i.site_id, i.start_date, shortfall
