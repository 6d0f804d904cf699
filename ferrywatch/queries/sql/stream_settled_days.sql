WITH timed AS (
    SELECT *, (event_ts_utc AT TIME ZONE 'UTC')::DATE AS ran, (ingested_ts_utc AT TIME ZONE 'UTC')::DATE AS arrived
    FROM transfer_events
    WHERE site_id IS NOT NULL AND event_ts_utc IS NOT NULL
), counted AS (
    SELECT * FROM timed
    WHERE (epoch_us(event_ts_utc) - epoch_us(ingested_ts_utc) > 86400000000 OR arrived - ran > 11) IS NOT TRUE
), mart AS (
    WITH transfer_events AS (SELECT * FROM counted) SELECT * FROM ({batch_reliability})
)
SELECT * FROM mart WHERE event_date + 11 < (SELECT max(least(ran, arrived)) FROM counted WHERE arrived IS NOT NULL)
