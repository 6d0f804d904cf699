WITH healthy AS (
    SELECT
        site_id,
        event_date,
        unnest(['delivery', 'valid', 'latency']) AS metric,
        round(unnest([min(delivery_rate_pct), min(valid_rate_pct), max(p95_latency_seconds)]) * 100) AS reading
    FROM site_day_core
    WHERE site_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY site_id, event_date
    HAVING NOT bool_or(any_flag)
), judged AS (
    SELECT *, if(metric = 'latency', reading > 0, reading BETWEEN 0 AND 10000) AS possible FROM healthy
), series AS (
    SELECT
        site_id,
        metric,
        count(*) FILTER (NOT possible) AS impossible_days,
        list_sort(list(reading) FILTER (possible)) AS ascending
    FROM judged
    GROUP BY ALL
), clipped AS (
    SELECT site_id, metric, event_date, greatest(least(reading, ascending[-3]), ascending[3]) AS x
    FROM judged JOIN series USING (site_id, metric)
    WHERE possible
), sides AS (
    SELECT
        site_id,
        metric,
        split.event_date AS shift_date,
        other.event_date - split.event_date AS t,
        other.x
    FROM clipped split
    JOIN clipped other USING (site_id, metric)
), splits AS (
    SELECT
        site_id,
        metric,
        shift_date,
        count(x) FILTER (t < 0) AS n1,
        count(x) FILTER (t >= 0) AS n2,
        sum(x) FILTER (t < 0) AS s1,
        sum(x) FILTER (t >= 0) AS s2,
        sum(x * x) - s1 * (s1 / n1) - s2 * (s2 / n2) AS left_by_step,
        regr_syy(x, t) - regr_sxy(x, t) * regr_slope(x, t) AS left_by_trend,
        greatest(left_by_step / (n1 + n2 - 2), 1) AS variance,
        list_avg(max_by(x, t, 3)) AS latest
    FROM sides
    GROUP BY site_id, metric, shift_date
    HAVING n1 >= 7 AND n2 >= 7
), best AS (
    SELECT *, abs(s2 / n2 - s1 / n1) / sqrt(variance / n1 + variance / n2) AS score
    FROM splits
    QUALIFY row_number() OVER (PARTITION BY site_id, metric ORDER BY score DESC, shift_date DESC) = 1
)
SELECT
    site_id,
    metric,
    score,
    shift_date,
    s1 / n1 / 100 AS mean_before,
    s2 / n2 / 100 AS mean_after,
    if(metric = 'latency', mean_after > mean_before, mean_after < mean_before) AS worsened,
    impossible_days
FROM best JOIN series USING (site_id, metric)
WHERE score >= 8 AND left_by_trend - left_by_step >= 4 * variance AND abs(latest - s2 / n2) < abs(latest - s1 / n1)
