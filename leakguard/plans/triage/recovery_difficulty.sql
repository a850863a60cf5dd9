-- depends: exception_identity, closed_case_outcomes
WITH ct AS (
  SELECT check_type, count(*) AS n, avg((outcome = 'RECOVERED')::INT) AS r, avg((outcome = 'WRITTEN_OFF')::INT) AS w,
         avg((outcome = 'FALSE_POSITIVE')::INT) AS f, avg(hours) AS h
  FROM closed_case_outcomes GROUP BY check_type),
cu AS (
  SELECT customer_id, avg((outcome = 'WRITTEN_OFF')::INT) AS w
  FROM (SELECT DISTINCT customer_id, md5(check_type || '|' || coalesce(reference_id, '')) AS case_key FROM exception_identity WHERE customer_id IS NOT NULL)
  JOIN closed_case_outcomes USING (case_key) GROUP BY customer_id),
j AS (
  SELECT e.exception_id, e.check_type, e.customer_id, CAST(coalesce(ct.n, 0) AS BIGINT) AS ct_feedback_count,
         CAST(coalesce(ct.r, 0.5) AS DOUBLE) AS ct_recovery_rate, CAST(coalesce(ct.w, 0) AS DOUBLE) AS ct_writeoff_rate,
         CAST(coalesce(ct.f, 0) AS DOUBLE) AS ct_false_positive_rate, CAST(coalesce(ct.h, 8.0) AS DOUBLE) AS ct_avg_hours,
         CAST(coalesce(cu.w, 0) AS DOUBLE) AS cust_writeoff_rate
  FROM exception_identity e LEFT JOIN ct ON ct.check_type = e.check_type LEFT JOIN cu ON cu.customer_id = e.customer_id)
SELECT *, CAST(0.4 * (1 - ct_recovery_rate) + 0.9 * ct_writeoff_rate + 0.6 * cust_writeoff_rate + 0.1 * least(ct_avg_hours / 15, 1) AS DOUBLE) AS recovery_difficulty_score
FROM j
