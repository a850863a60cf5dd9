-- Contracted monthly price versus billed monthly price per contract line.
WITH billed AS (
  SELECT DISTINCT line_id, contract_line_id, quantity, unit_selling_price
  FROM invoice_lines
  WHERE line_type = 'LINE' AND contract_line_id IS NOT NULL
),
priced AS (
  SELECT b.*, cl.contract_id, cl.product_code, cl.unit_price,
         CASE cl.billing_frequency WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Annual' THEN 12 END AS months
  FROM billed b JOIN contract_lines cl ON cl.line_id = b.contract_line_id
),
flagged AS (
  SELECT *, COALESCE(abs(unit_selling_price / months - unit_price) > 0.01 * abs(unit_price), FALSE) AS mismatch
  FROM priced
),
per_line AS (
  SELECT contract_line_id, contract_id, product_code, unit_price,
         count(line_id) AS billed_lines,
         count(*) FILTER (WHERE mismatch) AS mismatched_lines,
         COALESCE(sum(CASE WHEN mismatch THEN (unit_price * months - unit_selling_price) * quantity END), 0.0) AS under_billed
  FROM flagged
  GROUP BY ALL
)
SELECT p.contract_line_id AS line_id, c.contract_number, c.customer_id, p.product_code,
       p.unit_price AS contracted_price,
       CAST(p.billed_lines AS BIGINT) AS billed_lines,
       CAST(p.mismatched_lines AS BIGINT) AS mismatched_lines,
       round(p.under_billed, 2) AS under_billed,
       CASE WHEN p.mismatched_lines > 0 THEN 'MISMATCH' ELSE 'CLEAN' END AS reconciliation_status,
       greatest(round(p.under_billed, 2), 0.0) AS amount_at_risk,
       'rule_based' AS detection_method
FROM per_line p LEFT JOIN contracts c ON c.contract_id = p.contract_id
