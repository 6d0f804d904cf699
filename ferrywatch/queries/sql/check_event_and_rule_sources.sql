WITH reported AS (
    SELECT DISTINCT site_id, event_date FROM transfer_daily
), batched AS (
    SELECT DISTINCT site_id, (event_ts_utc AT TIME ZONE 'UTC')::DATE FROM transfer_events
), counted(check_id, violations) AS (
    SELECT 7, count(*) FROM ((FROM reported EXCEPT FROM batched) UNION ALL (FROM batched EXCEPT FROM reported))
    UNION ALL
    SELECT id, (SELECT count(*) FROM source_row_violations WHERE check_id = id) FROM (VALUES (8), (9), (10)) ids(id)
    UNION ALL
    SELECT 11, count(*) FROM (FROM reported EXCEPT SELECT site_id, event_date FROM quality_results)
)
SELECT check_id, check_name, if(violations = 0, 'PASS', 'FAIL') AS status, violations::BIGINT AS violations, protects
FROM counted
JOIN (VALUES
    (7, 'events_match_daily_site_days', 'Retry flags: they need batches and a daily row for the same site-day.'),
    (8, 'events_status_known', 'Failure counts: a failure under another name is counted as no failure.'),
    (9, 'events_retries_not_negative', 'Retry rates: they rest on a working counter.'),
    (10, 'rules_failed_within_evaluated', 'Rule failure rates: no more records can fail than were tested.'),
    (11, 'rules_cover_daily_site_days', 'Incident evidence: a day without rule results can name no rule.')
) AS described(check_id, check_name, protects) USING (check_id)
