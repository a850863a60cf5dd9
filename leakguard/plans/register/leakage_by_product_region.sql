-- depends: leakage_register
WITH l AS (SELECT DISTINCT * FROM invoice_lines WHERE line_type = 'LINE'),
src AS (
  SELECT 'contract_price_mismatch' AS t, line_id AS ref, product_code AS p, total_price AS a FROM contract_lines
  UNION ALL SELECT 'unauthorized_discount', quote_line_id, product_code, customer_price FROM quote_lines
  UNION ALL SELECT 'expired_quote_active', quote_id, product_code, customer_price FROM quote_lines
  UNION ALL SELECT 'doc_contract_mismatch', c.contract_number, cl.product_code, cl.total_price FROM contract_lines cl JOIN contracts c USING (contract_id)
  UNION ALL SELECT x.t, i.trx_number, l.product_code, l.extended_amount FROM l JOIN invoices i USING (trx_id), (VALUES ('fx_rate_deviation'), ('doc_invoice_mismatch')) x(t)
  UNION ALL SELECT 'ar_collection_risk', CAST(i.customer_id AS VARCHAR), l.product_code, l.extended_amount FROM l JOIN invoices i USING (trx_id) WHERE i.ar_status = 'OP'),
g AS (SELECT t, ref, p, sum(abs(a)) AS a FROM src WHERE p IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(a) OVER (PARTITION BY t, ref) AS total, count(*) OVER (PARTITION BY t, ref) AS n FROM g),
c AS (SELECT customer_id, min_by(coalesce(billing_country, 'UNKNOWN'), account_id) AS country FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT coalesce(w.p, 'NONE') AS product_code, coalesce(c.country, 'UNKNOWN') AS billing_country, r.check_type, count(*) AS exceptions,
       sum(r.amount_at_risk * CASE WHEN w.p IS NULL THEN 1 WHEN w.total > 0 THEN w.a / w.total ELSE 1.0 / w.n END) AS amount_at_risk
FROM leakage_register r LEFT JOIN w ON w.t = r.check_type AND w.ref = r.reference_id LEFT JOIN c ON c.customer_id = r.customer_id
GROUP BY ALL
