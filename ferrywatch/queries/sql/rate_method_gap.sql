WITH means AS (
    SELECT
        site_id,
        date_trunc('week', event_date)::DATE AS week_start,
        avg(delivery_rate_pct) AS delivery,
        avg(valid_rate_pct) AS valid
    FROM funnel_rates
    GROUP BY ALL
), methods AS (
    SELECT
        site_id,
        week_start,
        unnest(['delivery', 'valid']) AS metric,
        unnest([delivery_rate_pct, valid_rate_pct]) AS pooled_pct,
        unnest([delivery, valid]) AS mean_daily_pct
    FROM weekly_rollup
    JOIN means USING (site_id, week_start)
)
SELECT *, round(mean_daily_pct - pooled_pct, 6) + 0.0 AS gap_pp, coalesce(abs(gap_pp) > 0.005, false) AS differs
FROM methods
