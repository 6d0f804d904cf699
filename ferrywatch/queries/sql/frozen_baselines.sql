WITH early AS (SELECT * FROM transfer_daily WHERE event_date < DATE '2025-12-01')
SELECT * FROM (WITH transfer_daily AS (SELECT * FROM early) SELECT * FROM ({site_baselines}))
