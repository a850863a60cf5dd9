-- depends: customer_names
WITH l AS (
  SELECT trx_id,
         COALESCE(sum(extended_amount) FILTER (WHERE line_type = 'LINE'), 0.0) AS gross,
         COALESCE(sum(extended_amount) FILTER (WHERE line_type = 'ADJUSTMENT'), 0.0) AS credits
  FROM (SELECT DISTINCT ON (trx_id, line_id) trx_id, line_id, line_type, extended_amount FROM invoice_lines ORDER BY trx_id, line_id)
  GROUP BY trx_id
),
c AS (
  SELECT i.customer_id, sum(COALESCE(l.gross, 0.0)) AS billed_amount, sum(abs(COALESCE(l.credits, 0.0))) AS adjustment_amount,
         sum(CASE WHEN i.trx_type = 'CM' THEN abs(i.invoice_amount) ELSE 0.0 END) AS credit_memo_amount,
         CAST(count(*) AS BIGINT) AS invoices
  FROM invoices i LEFT JOIN l USING (trx_id) WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id
),
r AS (
  SELECT *, CASE WHEN billed_amount > 0 THEN (adjustment_amount + credit_memo_amount) / billed_amount END AS ratio FROM c
),
z AS (
  SELECT r.*, CASE WHEN s.sd > 0 THEN (r.ratio - s.mu) / s.sd END AS z
  FROM r, (SELECT avg(ratio) AS mu, stddev_pop(ratio) AS sd FROM r) s
)
SELECT 'bill_adjustment_anomaly' AS check_type, CASE WHEN ratio > 0.15 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       z.customer_id, n.account_name, invoices, billed_amount, adjustment_amount, credit_memo_amount,
       round(ratio, 4) AS adjustment_ratio, round(z, 3) AS zscore,
       round(greatest(adjustment_amount + credit_memo_amount - 0.05 * billed_amount, 0.0), 2) AS amount_at_risk,
       'rule_based' AS detection_method
FROM z LEFT JOIN customer_names n USING (customer_id)
WHERE COALESCE(ratio > 0.05, FALSE) OR COALESCE(z > 2.0, FALSE)
