WITH fleet AS (
    SELECT
        week_start,
        strftime(week_start, '%b %-d') || '–' || strftime(week_start + 6, '%b %-d, %Y') AS week_label,
        count(*) AS sites,
        coalesce(sum(records_received), 0)::BIGINT AS records_received,
        coalesce(sum(records_delivered), 0)::BIGINT AS records_delivered,
        coalesce(sum(records_valid), 0)::BIGINT AS records_valid
    FROM weekly_rollup
    WHERE week_start = (SELECT max(week_start) FROM weekly_rollup)
    GROUP BY week_start
)
SELECT
    *,
    records_delivered / nullif(records_received, 0) * 100 AS delivery_rate_pct,
    records_valid / nullif(records_delivered, 0) * 100 AS valid_rate_pct,
    'Fleet this week: ' || format('{:,}', records_received) || ' records received, '
        || coalesce(printf('%.1f%%', delivery_rate_pct), 'n/a') || ' delivered, '
        || coalesce(printf('%.1f%%', valid_rate_pct), 'n/a') || ' of deliveries valid.' AS fleet_line
FROM fleet
