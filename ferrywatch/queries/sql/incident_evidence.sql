WITH worst AS (
    SELECT
        i.site_id,
        start_date,
        end_date,
        min(delivery_rate_pct) AS min_delivery_pct,
        min(valid_rate_pct) AS min_valid_pct,
        max(p95_latency_seconds) AS worst_p95_seconds,
        if(bool_or(flag_valid), string_split(string_agg(dq_breaching_rule_ids, ','), ','), NULL) AS rule_ids
    FROM incident_windows i
    JOIN flagged_days f ON f.site_id = i.site_id AND f.event_date BETWEEN i.start_date AND i.end_date
    GROUP BY ALL
), batches AS (
    SELECT
        i.site_id,
        start_date,
        coalesce(sum(batches_total), 0)::BIGINT AS batches_total,
        coalesce(sum(batches_failed), 0)::BIGINT AS batches_failed,
        coalesce(sum(batches_retried), 0)::BIGINT AS batches_retried
    FROM incident_windows i
    LEFT JOIN batch_reliability b ON b.site_id = i.site_id AND b.event_date BETWEEN i.start_date AND i.end_date
    GROUP BY ALL
)
SELECT
    * EXCLUDE (rule_ids),
    coalesce(array_to_string(list_sort(list_distinct([id FOR id IN rule_ids IF id <> ''])), ','), '')
        AS breaching_rule_ids
FROM worst
JOIN site_baselines USING (site_id)
JOIN batches USING (site_id, start_date)
