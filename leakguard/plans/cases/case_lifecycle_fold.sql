-- Sequential fold of each case's events in (event_ts, event_id) order.
WITH RECURSIVE ev AS (
  SELECT *, row_number() OVER (PARTITION BY case_key ORDER BY event_ts, event_id) AS rn
  FROM (SELECT DISTINCT ON (event_id) * FROM case_events ORDER BY event_id)
),
f AS (
  SELECT case_key, CAST(0 AS BIGINT) AS rn, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS assignee,
         CAST(NULL AS TIMESTAMP) AS opened_ts, CAST(NULL AS TIMESTAMP) AS updated_ts,
         CAST(NULL AS DOUBLE) AS recovered_amount, CAST(0 AS BIGINT) AS rejected
  FROM (SELECT DISTINCT case_key FROM ev)
  UNION ALL
  SELECT case_key, rn,
         CASE WHEN acc AND event_type = 'OPENED' THEN 'New' WHEN acc AND event_type = 'STATUS_CHANGED' THEN to_status ELSE status END,
         CASE WHEN acc AND event_type = 'ASSIGNED' THEN new_assignee ELSE assignee END,
         CASE WHEN acc AND event_type = 'OPENED' THEN event_ts ELSE opened_ts END,
         CASE WHEN acc THEN event_ts ELSE updated_ts END,
         CASE WHEN acc AND event_type = 'STATUS_CHANGED' AND to_status = 'Recovered' THEN new_amount ELSE recovered_amount END,
         rejected + CASE WHEN acc THEN 0 ELSE 1 END
  FROM (
    SELECT f.case_key, e.rn, f.status, f.assignee, f.opened_ts, f.updated_ts, f.recovered_amount, f.rejected,
           e.event_type, e.to_status, e.event_ts, e.assignee AS new_assignee, e.recovered_amount AS new_amount,
           CASE
             WHEN e.event_type = 'OPENED' THEN f.status IS NULL
             WHEN e.event_type = 'STATUS_CHANGED' THEN
               COALESCE((f.status = 'New' AND e.to_status IN ('Investigating', 'WrittenOff'))
                     OR (f.status = 'Investigating' AND e.to_status IN ('Recovering', 'WrittenOff'))
                     OR (f.status = 'Recovering' AND e.to_status IN ('Recovered', 'WrittenOff')), FALSE)
               AND (e.to_status <> 'WrittenOff' OR COALESCE(e.reason, '') <> '')
             WHEN e.event_type = 'ASSIGNED' THEN e.assignee IS NOT NULL
             WHEN e.event_type = 'NOTE_ADDED' THEN TRUE
             ELSE FALSE
           END AS acc
    FROM f JOIN ev e ON e.case_key = f.case_key AND e.rn = f.rn + 1
  )
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_key ORDER BY rn DESC) AS k FROM f) WHERE k = 1),
first AS (SELECT case_key, check_type, reference_id FROM ev WHERE rn = 1)
SELECT l.case_key, fi.check_type, fi.reference_id, l.status, l.assignee, l.opened_ts, l.updated_ts, l.recovered_amount,
       l.rejected AS rejected_events, COALESCE(l.status IN ('Recovered', 'WrittenOff'), FALSE) AS closed
FROM last l JOIN first fi ON fi.case_key = l.case_key
