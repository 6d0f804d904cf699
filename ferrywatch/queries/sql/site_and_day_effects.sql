WITH RECURSIVE cells AS (
    SELECT 0 AS sweep, site_id, event_date, p95_latency_seconds AS p95, NULL::DOUBLE AS level, 1::DOUBLE AS factor
    FROM transfer_daily
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL AND p95_latency_seconds > 0
    UNION ALL
    SELECT *, median(p95 / new_level) OVER (PARTITION BY event_date)
    FROM (
        SELECT sweep + 1, site_id, event_date, p95, median(p95 / factor) OVER (PARTITION BY site_id) AS new_level
        FROM cells
        WHERE sweep < 5
    )
)
SELECT 'site' AS effect, site_id AS member, level AS value FROM cells WHERE sweep = 5
UNION
SELECT 'day', event_date::VARCHAR, factor FROM cells WHERE sweep = 5
