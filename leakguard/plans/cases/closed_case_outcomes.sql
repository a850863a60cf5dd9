-- depends: case_lifecycle_fold
WITH reasons AS (
  SELECT c.case_key, min_by(e.reason, (e.event_ts, e.event_id)) AS reason
  FROM case_lifecycle_fold c JOIN case_events e ON e.case_key = c.case_key
  WHERE c.status = 'WrittenOff' AND e.event_type = 'STATUS_CHANGED' AND e.to_status = 'WrittenOff' AND coalesce(e.reason, '') <> ''
    AND e.event_ts >= c.opened_ts
  GROUP BY c.case_key)
SELECT c.case_key, c.check_type, date_diff('microsecond', c.opened_ts, c.updated_ts) / 3.6e9 AS hours,
       CASE WHEN c.status = 'Recovered' THEN 'RECOVERED' WHEN lower(trim(r.reason)) = 'false positive' THEN 'FALSE_POSITIVE' ELSE 'WRITTEN_OFF' END AS outcome
FROM case_lifecycle_fold c LEFT JOIN reasons r ON r.case_key = c.case_key WHERE c.closed
