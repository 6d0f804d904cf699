WITH losses AS (
    SELECT
        if(grouping(site_id) = 1, 'fleet', 'site') AS level,
        coalesce(site_id, 'ALL') AS site_id,
        count(*) AS observations,
        sum(c.records_received)::BIGINT AS records_received,
        sum(c.records_received - records_delivered)::BIGINT AS lost_in_delivery,
        sum(records_delivered - records_valid)::BIGINT AS lost_in_validation
    FROM site_day_core c
    WHERE NOT any_flag AND c.site_id IS NOT NULL
        AND list_count([c.records_received, records_delivered, records_valid]) = 3
    GROUP BY ROLLUP (c.site_id)
    HAVING count(*) > 0
)
SELECT
    *,
    lost_in_delivery + lost_in_validation AS lost_total,
    lost_in_delivery / nullif(records_received, 0) * 100 AS delivery_loss_pct,
    lost_in_validation / nullif(records_received, 0) * 100 AS validation_loss_pct,
    lost_total / nullif(records_received, 0) * 100 AS total_loss_pct
FROM losses
