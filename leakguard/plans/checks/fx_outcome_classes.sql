WITH rates AS (
  SELECT from_currency, conversion_date, max(conversion_rate) AS market_rate
  FROM fx_rates WHERE to_currency = 'USD' GROUP BY ALL
),
j AS (
  SELECT i.*, r.market_rate,
         CASE WHEN i.currency = 'USD' THEN 'NOT_APPLICABLE'
              WHEN i.currency IS NULL OR i.currency NOT IN (SELECT from_currency FROM fx_rates) THEN 'fx_unsupported_currency'
              WHEN i.applied_exchange_rate IS NULL THEN 'fx_missing_applied_rate'
              WHEN r.market_rate IS NULL THEN 'fx_missing_market_rate'
              WHEN abs(i.applied_exchange_rate - r.market_rate) / r.market_rate > 0.01 THEN 'fx_rate_deviation'
              ELSE 'WITHIN_TOLERANCE' END AS fx_status
  FROM invoices i LEFT JOIN rates r ON r.from_currency = i.currency AND r.conversion_date = i.trx_date
)
SELECT fx_status, CAST(count(*) AS BIGINT) AS invoice_count, sum(invoice_amount) AS total_invoice_amount,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM j GROUP BY fx_status
