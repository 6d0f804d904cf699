WITH weeks AS (
    SELECT
        site_id,
        date_trunc('week', event_date)::DATE AS week_start,
        sum(batches_total)::BIGINT AS batches_total,
        sum(batches_failed)::BIGINT AS batches_failed,
        sum(batches_retried)::BIGINT AS batches_retried
    FROM batch_reliability
    GROUP BY ALL
)
SELECT
    *,
    round_even(batches_retried / nullif(batches_total, 0) * 100 * 100, 0) / 100 + 0.0 AS retry_rate_pct,
    round_even(batches_failed / nullif(batches_total, 0) * 100 * 100, 0) / 100 + 0.0 AS failure_rate_pct
FROM weeks
