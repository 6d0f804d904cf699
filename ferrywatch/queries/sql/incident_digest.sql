SELECT
    site_id,
    start_date,
    days,
    strftime(start_date, '%b %-d') || '–' || strftime(end_date, '%b %-d') AS span,
    replace(regexp_replace(dimensions, ',([^,]*)$', ' and \1'), ',', ', ') AS dimension_label,
    concat_ws(
        '; ',
        CASE WHEN dimensions LIKE '%delivery%' THEN
            printf('delivery fell to %.1f%% (baseline %.1f%%)', min_delivery_pct, baseline_delivery_pct) END,
        CASE WHEN dimensions LIKE '%data quality%' THEN
            printf('valid rate fell to %.1f%% (baseline %.1f%%)', min_valid_pct, baseline_valid_pct) END,
        CASE WHEN breaching_rule_ids <> '' THEN
            'rules ' || replace(breaching_rule_ids, ',', ', ') || ' breached' END,
        CASE WHEN dimensions LIKE '%latency%' THEN
            printf('worst daily p95 %ds (baseline %ds)', worst_p95_seconds, trunc(baseline_p95_s)::BIGINT) END,
        CASE
            WHEN dimensions NOT LIKE '%retries%' THEN NULL
            WHEN batches_failed > 0 THEN batches_failed || ' failed batches'
            ELSE if(batches_retried = batches_total, 'all ', '')
                || batches_retried || ' batches in the window retried, none failed'
        END
    ) AS details,
    coalesce('Recovered ' || strftime(recovered_date, '%b %-d') || '.', 'Ongoing at window end.') AS recovery
FROM incident_windows
JOIN incident_evidence USING (site_id, start_date, end_date)
