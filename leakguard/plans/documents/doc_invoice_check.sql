-- depends: doc_invoice_extract, customer_names
SELECT e.file_name, e.parse_succeeded, e.doc_invoice_number, e.doc_total_amount, e.doc_tax_amount, e.doc_customer_name,
       i.trx_number AS db_invoice_number, i.invoice_amount AS db_invoice_amount, i.tax_amount AS db_tax_amount,
       i.bill_id, i.customer_id, n.account_name,
       abs(COALESCE(e.doc_total_amount, 0) - COALESCE(i.invoice_amount, 0)) > 0.01 AS amount_mismatch,
       abs(COALESCE(e.doc_total_amount, 0) - COALESCE(i.invoice_amount, 0)) AS amount_variance
FROM doc_invoice_extract e
LEFT JOIN invoices i ON i.trx_number = e.doc_invoice_number
LEFT JOIN customer_names n ON n.customer_id = i.customer_id
