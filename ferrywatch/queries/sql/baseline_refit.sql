WITH RECURSIVE kept AS (
    SELECT
        site_id, 0 AS fits, delivery_rate_pct AS d, valid_rate_pct AS v, p95_latency_seconds AS p, flag_retry,
        NULL::DOUBLE AS base_d, NULL::DOUBLE AS base_v, NULL::DOUBLE AS base_p, false AS dropped, true AS moving
    FROM site_day_core
    WHERE site_id IS NOT NULL
    UNION ALL
    SELECT *, bool_or(dropped) OVER (PARTITION BY site_id)
    FROM (
        SELECT
            site_id, fits + 1, d, v, p, flag_retry,
            round_even((quantile_disc(d, 0.5) OVER w - quantile_disc(-d, 0.5) OVER w) / 2 * 100, 0) / 100 AS new_d,
            round_even((quantile_disc(v, 0.5) OVER w - quantile_disc(-v, 0.5) OVER w) / 2 * 100, 0) / 100 AS new_v,
            median(p) OVER w AS new_p,
            (d < new_d - 2.0 OR v < new_v - 2.0 OR p > 1.5 * new_p OR flag_retry) IS TRUE AS dropped
        FROM kept
        WHERE moving AND NOT kept.dropped
        WINDOW w AS (PARTITION BY site_id)
    )
)
SELECT
    site_id,
    max(base_d) FILTER (NOT moving) + 0.0 AS baseline_delivery_pct,
    max(base_v) FILTER (NOT moving) + 0.0 AS baseline_valid_pct,
    max(base_p) FILTER (NOT moving) AS baseline_p95_s,
    count(DISTINCT fits) FILTER (dropped)::INT AS rounds,
    count(*) FILTER (NOT moving) AS rows_kept,
    count(*) FILTER (dropped) AS rows_dropped
FROM kept
GROUP BY site_id
