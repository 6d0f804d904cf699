WITH flags AS (
    SELECT
        event_date,
        site_id,
        unnest(['delivery', 'data quality', 'latency', 'retries']) AS dimension,
        unnest([flag_delivery, flag_valid, flag_latency, flag_retry]) AS flagged
    FROM site_day_core
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL
), counts AS (
    SELECT
        event_date,
        dimension,
        count(DISTINCT site_id) FILTER (flagged) AS sites_flagged,
        count(DISTINCT site_id) AS sites_reporting,
        sites_flagged / sites_reporting AS share
    FROM flags
    GROUP BY event_date, dimension
), usual AS (
    SELECT dimension, (quantile_disc(share, 0.5) - quantile_disc(-share, 0.5)) / 2 AS usual_share
    FROM counts
    GROUP BY ALL
)
SELECT
    counts.* EXCLUDE (share),
    usual_share * sites_reporting AS sites_expected,
    (sites_flagged - sites_expected) / sqrt(greatest(sites_expected, 1)) AS excess_sigmas,
    excess_sigmas > 4 AS fleet_wide
FROM counts
JOIN usual USING (dimension)
