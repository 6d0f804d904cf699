SELECT
    *,
    round_even(records_delivered / nullif(records_received, 0) * 100 * 100, 0) / 100 + 0.0 AS delivery_rate_pct,
    round_even(records_valid / nullif(records_delivered, 0) * 100 * 100, 0) / 100 + 0.0 AS valid_rate_pct
FROM transfer_daily
