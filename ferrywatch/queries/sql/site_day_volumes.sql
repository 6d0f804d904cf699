SELECT site_id, event_date, sum(records_received)::BIGINT AS volume
FROM transfer_daily
WHERE site_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
HAVING volume IS NOT NULL
