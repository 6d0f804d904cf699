SELECT * FROM weekly_rollup
