WITH weeks AS (
    SELECT
        week_start,
        count(*) AS sites,
        count(*) FILTER (flagged_days > 0) AS sites_in_review,
        count(*) FILTER (flag_volume_swing) AS sites_with_swing,
        coalesce(sum(records_received), 0)::BIGINT AS records_received,
        coalesce(sum(records_delivered), 0)::BIGINT AS records_delivered,
        coalesce(sum(records_valid), 0)::BIGINT AS records_valid
    FROM weekly_rollup
    GROUP BY ALL
)
SELECT
    *,
    round_even(records_delivered / nullif(records_received, 0) * 100 * 100, 0) / 100 + 0.0 AS delivery_rate_pct,
    round_even(records_valid / nullif(records_delivered, 0) * 100 * 100, 0) / 100 + 0.0 AS valid_rate_pct,
    round_even((records_received / nullif(lag(records_received) OVER in_order, 0) - 1) * 100 * 10, 0) / 10 + 0.0
        AS wow_received_pct
FROM weeks
WINDOW in_order AS (ORDER BY week_start)
