-- Expected schedule rows (own month + 12 ratable months for annual lines) versus actual rows per invoice.
WITH annual AS (
  SELECT DISTINCT il.trx_id FROM invoice_lines il JOIN contract_lines cl ON cl.line_id = il.contract_line_id
  WHERE il.line_type = 'LINE' AND cl.billing_frequency = 'Annual'
),
eligible AS (
  SELECT i.trx_id, i.trx_date, a.trx_id IS NOT NULL AS has_annual
  FROM invoices i LEFT JOIN annual a USING (trx_id) WHERE i.trx_type = 'INV' AND i.complete_flag = 'Y'
),
exp_rows AS (
  SELECT trx_id, strftime(trx_date, '%b-%y') AS period_name FROM eligible
  UNION ALL
  SELECT trx_id, strftime(date_trunc('month', trx_date) + to_months(k), '%b-%y')
  FROM eligible, range(12) AS r(k) WHERE has_annual
),
e AS (SELECT trx_id, period_name, count(*) AS ex FROM exp_rows GROUP BY ALL),
a AS (
  SELECT trx_id, period_name, count(*) AS act,
         count(*) FILTER (WHERE rec_status = 'DEFERRED' AND recognition_date <= DATE '2026-01-15') AS stale
  FROM revenue_schedule GROUP BY ALL
),
j AS (
  SELECT COALESCE(e.trx_id, a.trx_id) AS trx_id, COALESCE(ex, 0) AS ex, COALESCE(act, 0) AS act, COALESCE(stale, 0) AS stale
  FROM e FULL OUTER JOIN a ON a.trx_id = e.trx_id AND a.period_name = e.period_name
),
per AS (
  SELECT trx_id, CAST(sum(ex) AS BIGINT) AS expected_rows, CAST(sum(act) AS BIGINT) AS schedule_rows,
         CAST(sum(greatest(ex - act, 0)) AS BIGINT) AS missing_rows, CAST(sum(greatest(act - ex, 0)) AS BIGINT) AS unexpected_rows,
         CAST(sum(stale) AS BIGINT) AS overdue_deferrals
  FROM j GROUP BY trx_id
)
SELECT p.trx_id, i.trx_number, i.customer_id, i.trx_type, i.complete_flag, p.expected_rows, p.schedule_rows, p.missing_rows,
       p.unexpected_rows, p.overdue_deferrals,
       CASE WHEN p.expected_rows = 0 THEN 'UNEXPECTED_SCHEDULE'
            WHEN p.missing_rows > 0 OR p.unexpected_rows > 0 THEN 'INCOMPLETE'
            WHEN p.overdue_deferrals > 0 THEN 'STALE_DEFERRAL' ELSE 'COMPLETE' END AS schedule_status
FROM per p LEFT JOIN invoices i USING (trx_id)
