WITH active AS (
  SELECT cl.*, c.contract_number, c.customer_id, c.start_date
  FROM contract_lines cl JOIN contracts c ON c.contract_id = cl.contract_id
  WHERE c.status = 'Activated' AND c.start_date <= DATE '2026-01-15'
    AND (c.end_date IS NULL OR c.end_date >= DATE '2026-01-15')
),
gaps AS (
  SELECT * FROM active a
  WHERE NOT EXISTS (SELECT 1 FROM invoice_lines il
                    WHERE il.contract_line_id = a.line_id AND il.line_type = 'LINE' AND il.extended_amount > 0)
),
m AS (
  SELECT *, (year(DATE '2026-01-15') - year(start_date)) * 12 + month(DATE '2026-01-15') - month(start_date) AS m0
  FROM gaps
)
SELECT line_id, contract_id, contract_number, customer_id, product_code, circuit_id,
       round(unit_price * quantity, 2) AS expected_monthly,
       CAST(CASE WHEN start_date + to_months(m0) > DATE '2026-01-15' THEN m0 - 1 ELSE m0 END AS INTEGER) AS months_active,
       round(round(unit_price * quantity, 2) * CASE WHEN start_date + to_months(m0) > DATE '2026-01-15' THEN m0 - 1 ELSE m0 END, 2) AS amount_at_risk
FROM m
