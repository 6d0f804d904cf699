WITH weeks AS (
    SELECT
        site_id,
        date_trunc('week', event_date)::DATE AS week_start,
        count(*) AS days_reported,
        coalesce(sum(records_received), 0)::BIGINT AS records_received,
        coalesce(sum(records_delivered), 0)::BIGINT AS records_delivered,
        coalesce(sum(records_valid), 0)::BIGINT AS records_valid
    FROM daily_upsert
    GROUP BY ALL
)
SELECT
    *,
    round_even(records_delivered / nullif(records_received, 0) * 100 * 100, 0) / 100 + 0.0 AS delivery_rate_pct,
    round_even(records_valid / nullif(records_delivered, 0) * 100 * 100, 0) / 100 + 0.0 AS valid_rate_pct
FROM weeks
