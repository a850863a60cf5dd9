WITH billed AS (
  SELECT DISTINCT il.line_id, il.contract_line_id, il.trx_id, il.extended_amount, i.period_start AS billing_month
  FROM invoice_lines il JOIN invoices i ON i.trx_id = il.trx_id
  WHERE il.line_type = 'LINE' AND il.contract_line_id IS NOT NULL
)
SELECT contract_line_id, billing_month, CAST(count(*) AS BIGINT) AS billed_lines,
       CAST(count(DISTINCT trx_id) AS BIGINT) AS invoices, sum(extended_amount) AS billed_amount,
       sum(extended_amount) - max(extended_amount) AS duplicate_amount
FROM billed GROUP BY contract_line_id, billing_month HAVING count(*) >= 2
