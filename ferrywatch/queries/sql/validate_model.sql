SELECT * FROM check_daily_source
UNION ALL
SELECT * FROM check_event_and_rule_sources
UNION ALL
SELECT * FROM check_built_models
