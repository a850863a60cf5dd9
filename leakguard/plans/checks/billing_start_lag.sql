WITH first AS (
  SELECT il.contract_line_id, min(i.period_start) AS first_billed
  FROM invoice_lines il JOIN invoices i ON i.trx_id = il.trx_id
  WHERE il.line_type = 'LINE' AND il.extended_amount > 0 AND il.contract_line_id IS NOT NULL
  GROUP BY il.contract_line_id
)
SELECT cl.line_id, c.contract_number, c.customer_id, c.start_date, f.first_billed,
       CAST(date_diff('day', c.start_date, f.first_billed) AS INTEGER) AS lag_days,
       round(cl.unit_price * cl.quantity * date_diff('day', c.start_date, f.first_billed) / 30, 2) AS unbilled_estimate
FROM contract_lines cl JOIN contracts c ON c.contract_id = cl.contract_id
JOIN first f ON f.contract_line_id = cl.line_id
WHERE date_diff('day', c.start_date, f.first_billed) > 45
