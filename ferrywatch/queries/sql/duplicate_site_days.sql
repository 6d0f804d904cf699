SELECT event_date, site_id, count(*) AS row_count, count(DISTINCT d) AS versions, count(DISTINCT workflow) AS workflows
FROM transfer_daily d
GROUP BY ALL
HAVING row_count > 1
