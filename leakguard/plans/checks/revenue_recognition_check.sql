-- depends: customer_names
WITH sched AS (
  SELECT period_name,
         sum(CASE WHEN rec_status = 'RECOGNIZED' THEN recognized_amount ELSE 0 END) AS scheduled_recognized,
         sum(CASE WHEN rec_status = 'DEFERRED' THEN recognized_amount ELSE 0 END) AS scheduled_deferred,
         CAST(count(*) AS BIGINT) AS schedule_entries
  FROM revenue_schedule GROUP BY period_name
),
gl AS (
  SELECT period_name, sum(entered_cr) AS gl_revenue_posted FROM journal_lines WHERE account = '4000' GROUP BY period_name
),
dom AS (
  SELECT period_name, customer_id FROM (
    SELECT rs.period_name, i.customer_id,
           row_number() OVER (PARTITION BY rs.period_name
                              ORDER BY sum(CASE WHEN rs.rec_status = 'RECOGNIZED' THEN rs.recognized_amount ELSE 0 END) DESC, i.customer_id) AS rn
    FROM revenue_schedule rs JOIN invoices i ON i.trx_id = rs.trx_id
    WHERE i.customer_id IS NOT NULL
    GROUP BY rs.period_name, i.customer_id
  ) WHERE rn = 1
),
j AS (
  SELECT COALESCE(s.period_name, g.period_name) AS period_name, s.scheduled_recognized, s.scheduled_deferred,
         s.schedule_entries, g.gl_revenue_posted
  FROM sched s FULL OUTER JOIN gl g ON s.period_name IS NOT DISTINCT FROM g.period_name
)
SELECT j.period_name, d.customer_id, n.account_name, j.scheduled_recognized, j.scheduled_deferred, j.schedule_entries,
       j.gl_revenue_posted,
       COALESCE(j.scheduled_recognized, 0) - COALESCE(j.gl_revenue_posted, 0) AS recognition_variance,
       COALESCE(abs(COALESCE(j.scheduled_recognized, 0) - COALESCE(j.gl_revenue_posted, 0))
                / NULLIF(greatest(j.scheduled_recognized, j.gl_revenue_posted), 0) > 0.05, FALSE) AS material_timing_mismatch,
       'rule_based' AS detection_method
FROM j LEFT JOIN dom d ON d.period_name = j.period_name
LEFT JOIN customer_names n ON n.customer_id = d.customer_id
