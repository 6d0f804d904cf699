WITH volumes AS (
    SELECT
        if(grouping(site_id) = 1, 'fleet', 'site') AS level,
        coalesce(site_id, 'ALL') AS site_id,
        coalesce(sum(records_received), 0)::BIGINT AS records_received,
        coalesce(sum(records_delivered), 0)::BIGINT AS records_delivered,
        coalesce(sum(records_valid), 0)::BIGINT AS records_valid
    FROM transfer_daily d
    WHERE d.site_id IS NOT NULL
    GROUP BY ROLLUP (d.site_id)
    HAVING count(*) > 0
)
SELECT
    *,
    records_received / nullif((SELECT records_received FROM volumes WHERE level = 'fleet'), 0) * 100 AS share_pct,
    round_even(records_delivered / nullif(records_received, 0) * 100 * 100, 0) / 100 + 0.0 AS delivery_rate_pct,
    round_even(records_valid / nullif(records_delivered, 0) * 100 * 100, 0) / 100 + 0.0 AS valid_rate_pct
FROM volumes
