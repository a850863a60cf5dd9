-- depends: exception_identity, triage_priority, case_lifecycle_fold
WITH c AS (
  SELECT t.check_type, coalesce(e.reference_id, '') AS reference_id, count(*) AS exceptions, sum(t.amount_at_risk) AS amount_at_risk
  FROM triage_priority t JOIN exception_identity e ON e.exception_id = t.exception_id
  GROUP BY ALL HAVING bool_and(t.triage_priority = 'P4'))
SELECT md5(c.check_type || '|' || c.reference_id) AS case_key, c.check_type, c.reference_id, c.exceptions, c.amount_at_risk, f.case_key IS NOT NULL AS was_open
FROM c LEFT JOIN case_lifecycle_fold f ON f.case_key = md5(c.check_type || '|' || c.reference_id)
WHERE f.case_key IS NULL OR f.status = 'New'
