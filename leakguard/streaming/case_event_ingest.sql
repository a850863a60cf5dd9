-- Each case event once, flagged late when it arrived more than 24 hours after it happened.
SELECT *, COALESCE(ingest_ts > event_ts + INTERVAL 24 HOURS, FALSE) AS late
FROM (SELECT DISTINCT ON (event_id) * FROM case_events ORDER BY event_id)
