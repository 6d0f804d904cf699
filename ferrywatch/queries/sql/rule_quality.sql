SELECT *, round_even(records_failed / nullif(records_evaluated, 0) * 100 * 1000, 0) / 1000 + 0.0 AS rule_fail_pct
FROM quality_results
