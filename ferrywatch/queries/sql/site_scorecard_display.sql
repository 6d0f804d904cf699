SELECT
    site_id,
    format('{:,}', records_received) AS received_text,
    coalesce(printf('%+.1f%%', wow_received_pct), 'n/a') AS wow_text,
    coalesce(printf('%.1f%%', delivery_rate_pct), 'n/a')
        || ' (' || coalesce(printf('%.1f%%', baseline_delivery_pct), 'n/a') || ')' AS delivery_text,
    coalesce(printf('%.1f%%', valid_rate_pct), 'n/a')
        || ' (' || coalesce(printf('%.1f%%', baseline_valid_pct), 'n/a') || ')' AS valid_text,
    coalesce(worst_daily_p95_seconds || 's', 'n/a')
        || ' (' || coalesce(trunc(baseline_p95_s)::BIGINT || 's', 'n/a') || ')' AS p95_text,
    batches_failed || ' / ' || batches_retried AS batches_text,
    status
FROM site_scorecard
