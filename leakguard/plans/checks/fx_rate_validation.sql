-- depends: customer_names
WITH rates AS (
  SELECT from_currency, conversion_date, max(conversion_rate) AS market_rate
  FROM fx_rates WHERE to_currency = 'USD' GROUP BY ALL
),
j AS (
  SELECT i.*, r.market_rate,
         COALESCE(i.currency IS NOT NULL AND i.currency <> 'USD' AND i.applied_exchange_rate IS NOT NULL
                  AND r.market_rate IS NOT NULL AND r.market_rate <> 0
                  AND abs(i.applied_exchange_rate - r.market_rate) / r.market_rate > 0.01, FALSE) AS flagged
  FROM invoices i LEFT JOIN rates r ON r.from_currency = i.currency AND r.conversion_date = i.trx_date
)
SELECT j.trx_id, j.trx_number, j.trx_date, j.currency, j.invoice_amount, j.applied_exchange_rate, j.market_rate,
       j.customer_id, n.account_name, j.flagged AS rate_deviation_flag,
       CASE WHEN j.flagged THEN j.invoice_amount * abs(j.applied_exchange_rate - j.market_rate) / j.market_rate ELSE 0.0 END AS amount_at_risk,
       'rule_based' AS detection_method
FROM j LEFT JOIN customer_names n ON n.customer_id = j.customer_id
