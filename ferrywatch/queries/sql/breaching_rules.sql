SELECT * FROM rule_quality WHERE rule_fail_pct > 1
