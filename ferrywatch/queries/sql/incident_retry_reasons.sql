WITH reasons AS (
    SELECT
        i.site_id,
        start_date,
        coalesce(
            nullif(translate(trim(retry_reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
            'unknown'
        ) AS reason,
        count(*) AS batches_retried,
        sum(retry_count)::BIGINT AS retries,
        count(*) FILTER (status = 'failed') AS batches_failed
    FROM incident_windows i
    JOIN dated_events e ON e.site_id = i.site_id AND e.event_date BETWEEN i.start_date AND i.end_date
    WHERE retry_count > 0
    GROUP BY ALL
)
SELECT *, batches_retried / sum(batches_retried) OVER (PARTITION BY site_id, start_date) * 100 AS share_pct
FROM reasons
