-- Orphan references per relation.
WITH r AS (
SELECT 'contracts.account_id->accounts.account_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts WHERE accounts.account_id = x.account_id)) AS orphan_rows
FROM contracts x WHERE x.account_id IS NOT NULL
UNION ALL
SELECT 'contract_lines.contract_id->contracts.contract_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contracts WHERE contracts.contract_id = x.contract_id)) AS orphan_rows
FROM contract_lines x WHERE x.contract_id IS NOT NULL
UNION ALL
SELECT 'quote_lines.account_id->accounts.account_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts WHERE accounts.account_id = x.account_id)) AS orphan_rows
FROM quote_lines x WHERE x.account_id IS NOT NULL
UNION ALL
SELECT 'invoices.customer_id->accounts.customer_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM accounts WHERE accounts.customer_id = x.customer_id)) AS orphan_rows
FROM invoices x WHERE x.customer_id IS NOT NULL
UNION ALL
SELECT 'invoice_lines.trx_id->invoices.trx_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM invoices WHERE invoices.trx_id = x.trx_id)) AS orphan_rows
FROM invoice_lines x WHERE x.trx_id IS NOT NULL
UNION ALL
SELECT 'invoice_lines.contract_line_id->contract_lines.line_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contract_lines WHERE contract_lines.line_id = x.contract_line_id)) AS orphan_rows
FROM invoice_lines x WHERE x.contract_line_id IS NOT NULL
UNION ALL
SELECT 'journal_lines.trx_id->invoices.trx_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM invoices WHERE invoices.trx_id = x.trx_id)) AS orphan_rows
FROM journal_lines x WHERE x.trx_id IS NOT NULL
UNION ALL
SELECT 'revenue_schedule.trx_id->invoices.trx_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM invoices WHERE invoices.trx_id = x.trx_id)) AS orphan_rows
FROM revenue_schedule x WHERE x.trx_id IS NOT NULL
)
SELECT relation, CAST(child_rows AS BIGINT) AS child_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows,
       CASE WHEN orphan_rows = 0 THEN 'GREEN' ELSE 'RED' END AS status
FROM r
