SELECT * REPLACE (if(check_id > 11, 'SKIP', status) AS status, if(check_id > 11, NULL, violations) AS violations)
FROM validate_model
