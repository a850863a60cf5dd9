WITH s AS (SELECT cl.*, c.customer_id FROM contract_lines cl LEFT JOIN contracts c ON c.contract_id = cl.contract_id),
l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE line_type = 'LINE' ORDER BY line_id),
ci AS (SELECT circuit_id, min(line_id) AS id FROM s WHERE circuit_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
pr AS (SELECT customer_id, product_code, min(line_id) AS id FROM s WHERE customer_id IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
m AS (
  SELECT l.*, coalesce(d.line_id, ci.id, pr.id) AS id,
         CASE WHEN d.line_id IS NOT NULL THEN 'CONTRACT_LINE' WHEN ci.id IS NOT NULL THEN 'CIRCUIT' WHEN pr.id IS NOT NULL THEN 'PRODUCT' ELSE 'UNRESOLVED' END AS match_method
  FROM l LEFT JOIN s d ON d.line_id = l.contract_line_id LEFT JOIN ci ON ci.circuit_id = l.circuit_id
  LEFT JOIN pr ON pr.customer_id = l.customer_id AND pr.product_code = l.product_code)
SELECT m.line_id AS invoice_line_id, m.trx_id, m.id AS contract_line_id, s.contract_id, coalesce(s.circuit_id, m.circuit_id) AS circuit_id,
       coalesce(s.customer_id, m.customer_id) AS customer_id, m.match_method, coalesce(s.customer_id <> m.customer_id, FALSE) AS customer_conflict
FROM m LEFT JOIN s ON s.line_id = m.id
UNION ALL
SELECT NULL, NULL, line_id, contract_id, circuit_id, customer_id, 'NOT_BILLED', FALSE FROM s WHERE line_id NOT IN (SELECT id FROM m WHERE id IS NOT NULL)
