-- depends: customer_names
WITH open_items AS (
  SELECT *, date_diff('day', due_date, DATE '2026-01-15') AS days FROM invoices
  WHERE ar_status = 'OP' AND customer_id IS NOT NULL
),
b AS (
  SELECT *, CASE WHEN days <= 0 THEN 'Current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
                 WHEN days <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket
  FROM open_items
),
g AS (
  SELECT customer_id, aging_bucket, CAST(count(*) AS BIGINT) AS invoice_count,
         sum(amount_due_remaining) AS total_outstanding, sum(amount_due_original) AS total_billed
  FROM b GROUP BY ALL
)
SELECT g.customer_id, n.account_name AS customer_name, g.aging_bucket, g.invoice_count, g.total_outstanding, g.total_billed,
       CASE WHEN g.total_billed > 0 THEN round(g.total_outstanding / (g.total_billed / 365), 1) ELSE 0.0 END AS estimated_dso_days,
       CASE WHEN g.aging_bucket IN ('61-90', '90+') THEN 'HIGH' WHEN g.aging_bucket = '31-60' THEN 'MEDIUM' ELSE 'LOW' END AS collection_risk,
       'rule_based' AS detection_method
FROM g LEFT JOIN customer_names n ON n.customer_id = g.customer_id
WHERE g.total_outstanding >= 0
