-- Accepted invoice lines once per line_id.
SELECT DISTINCT ON (line_id) *
FROM invoice_lines
WHERE line_id IS NOT NULL AND trx_id IS NOT NULL AND quantity IS NOT NULL AND unit_selling_price IS NOT NULL
  AND extended_amount IS NOT NULL AND line_type IN ('LINE', 'ADJUSTMENT')
ORDER BY line_id
