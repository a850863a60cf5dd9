WITH posted AS (
  SELECT trx_id, sum(coalesce(entered_dr, 0) - coalesce(entered_cr, 0)) AS posted_usd, bool_or(je_status = 'U') AS has_unposted
  FROM journal_lines WHERE account = '1200' AND trx_id IS NOT NULL GROUP BY trx_id),
i AS (
  SELECT *, (invoice_amount + tax_amount) * CASE WHEN currency = 'USD' THEN 1 WHEN currency IS NOT NULL THEN applied_exchange_rate END AS expected_usd
  FROM invoices WHERE complete_flag = 'Y')
SELECT i.trx_id, i.trx_number, i.customer_id, i.expected_usd, p.posted_usd,
       round(i.expected_usd - coalesce(p.posted_usd, 0), 2) AS difference_usd,
       CASE WHEN p.posted_usd IS NULL THEN 'NOT_POSTED' WHEN i.expected_usd IS NULL THEN 'NO_RATE'
            WHEN abs(p.posted_usd - i.expected_usd) > 0.05 * abs(i.expected_usd) + 0.01 THEN 'AMOUNT_DIFFERS'
            WHEN p.has_unposted THEN 'UNPOSTED' ELSE 'POSTED' END AS posting_status
FROM i LEFT JOIN posted p ON p.trx_id = i.trx_id
