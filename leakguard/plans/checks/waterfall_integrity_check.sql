-- Per invoice: gross LINE charges + ADJUSTMENT credits vs header amount; amount + tax vs amount due.
WITH l AS (
  SELECT trx_id,
         COALESCE(sum(extended_amount) FILTER (WHERE line_type = 'LINE'), 0.0) AS gross,
         COALESCE(sum(extended_amount) FILTER (WHERE line_type = 'ADJUSTMENT'), 0.0) AS credits
  FROM (SELECT DISTINCT ON (trx_id, line_id) trx_id, line_id, line_type, extended_amount FROM invoice_lines ORDER BY trx_id, line_id)
  GROUP BY trx_id
),
j AS (
  SELECT i.*, COALESCE(l.gross, 0.0) AS gross, COALESCE(l.credits, 0.0) AS credits
  FROM invoices i LEFT JOIN l USING (trx_id)
)
SELECT trx_id, trx_number, customer_id, trx_type, gross AS gross_charges, credits, gross + credits AS net_from_lines,
       invoice_amount, tax_amount, amount_due_original, amount_due_remaining,
       round(invoice_amount - (gross + credits), 2) AS line_variance,
       round(amount_due_original - (invoice_amount + tax_amount), 2) AS due_variance,
       abs(invoice_amount - (gross + credits)) <= 0.01 AS lines_match_header,
       abs(amount_due_original - (invoice_amount + tax_amount)) <= 0.01 AS due_matches_components,
       CASE WHEN abs(invoice_amount - (gross + credits)) <= 0.01 AND abs(amount_due_original - (invoice_amount + tax_amount)) <= 0.01
                 AND amount_due_remaining <= amount_due_original + 0.01 THEN 'CONSISTENT' ELSE 'BROKEN' END AS waterfall_status,
       round(greatest(abs(invoice_amount - (gross + credits)), abs(amount_due_original - (invoice_amount + tax_amount))), 2) AS amount_at_risk
FROM j
