WITH lines(place, start_date, site_id, section, line) AS (
    SELECT 1, NULL::DATE, NULL::VARCHAR, 'week', '**Week of ' || week_label || '**' FROM fleet_summary
    UNION ALL
    SELECT 2, NULL, site_id, 'site', '| ' || concat_ws(
        ' | ', site_id, received_text, wow_text, delivery_text, valid_text, p95_text, batches_text, status
    ) || ' |'
    FROM site_scorecard_display
    UNION ALL
    SELECT 3, NULL, NULL, 'fleet', fleet_line FROM fleet_summary
    UNION ALL
    SELECT 4, start_date, site_id, 'incident',
        printf('- **%s, %s** (%s, %d days): %s. %s', site_id, span, dimension_label, days, details, recovery)
    FROM incident_digest
)
SELECT row_number() OVER (ORDER BY place, start_date, site_id) AS line_no, section, line FROM lines
