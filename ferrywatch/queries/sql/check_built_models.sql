WITH dated AS (
    SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM site_day_core
), expected AS (
    SELECT
        site_id,
        week_start,
        count(*) AS days,
        coalesce(sum(records_received), 0)::BIGINT AS received,
        coalesce(sum(records_delivered), 0)::BIGINT AS delivered,
        coalesce(sum(records_valid), 0)::BIGINT AS valid
    FROM dated
    WHERE site_id IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT * FROM weekly_rollup FULL JOIN expected USING (site_id, week_start)
), counted(check_id, violations) AS (
    SELECT 12, abs(count(*) - (SELECT count(*) FROM transfer_daily)) FROM dated
    UNION ALL
    SELECT 13, count(*) FROM dated
    WHERE (delivery_rate_pct BETWEEN 0 AND 100 AND valid_rate_pct BETWEEN 0 AND 100) IS NOT TRUE
    UNION ALL
    SELECT 14, count(*) FILTER (records_received IS NULL OR days IS DISTINCT FROM 7)
        + abs(count(records_received) - (SELECT count(DISTINCT site_id) * count(DISTINCT week_start) FROM dated))
    FROM compared
    UNION ALL
    SELECT 15, count(*) FROM compared
    WHERE (records_received = received AND records_delivered = delivered AND records_valid = valid) IS NOT TRUE
    UNION ALL
    SELECT 16, count(*) FROM compared
    WHERE (
        delivery_rate_pct = round_even(delivered / nullif(received, 0) * 100 * 100, 0) / 100 + 0.0
        AND valid_rate_pct = round_even(valid / nullif(delivered, 0) * 100 * 100, 0) / 100 + 0.0
    ) IS NOT TRUE
)
SELECT check_id, check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations::BIGINT AS violations, protects
FROM counted
JOIN (VALUES
    (12, 'core_no_fan_out', 'Every total: rows gained or lost in a join distort them all.'),
    (13, 'core_rates_within_bounds', 'Rate flags: a rate outside 0 to 100 can only come from a wrong count.'),
    (14, 'weekly_seven_day_grain', 'Volume swings: they compare weeks of equal length.'),
    (15, 'weekly_volumes_tie_back', 'The scorecard: its volumes are those of the core.'),
    (16, 'weekly_rates_pooled', 'Weekly rates: busy days must weigh more than quiet ones.')
) AS described(check_id, check_name, protects) USING (check_id)
