-- Financial summary of each invoice document; unreadable documents kept as failed parses.
WITH d AS (
  SELECT path AS file_name, try(decode(content)) AS t FROM doc_files WHERE starts_with(path, 'landing/invoices/')
),
p AS (
  SELECT file_name, t, COALESCE(regexp_matches(t, '(?im)^[ \t]*\QInvoice Number\E[ \t]*:'), FALSE) AS ok FROM d
),
v AS (
  SELECT file_name, ok,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QInvoice Number\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QInvoice Number\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS invoice_number,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QBill To\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QBill To\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS bill_to,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QBilling Period\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QBilling Period\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS billing_period,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QTax\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QTax\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS tax,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QTotal Amount Due\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QTotal Amount Due\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS total,
         CASE WHEN regexp_matches(t, '(?im)^[ \t]*\QDue Date\E[ \t]*:([^\r\n]*)') THEN regexp_replace(regexp_extract(t, '(?im)^[ \t]*\QDue Date\E[ \t]*:([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS due_date
  FROM p
)
SELECT file_name, ok AS parse_succeeded,
       CASE WHEN ok THEN invoice_number END AS doc_invoice_number,
       CASE WHEN ok THEN bill_to END AS doc_customer_name,
       CASE WHEN ok THEN billing_period END AS doc_billing_period,
       CASE WHEN ok THEN TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(tax, 'USD', '', 'gi'), '[$,\s]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN regexp_replace(regexp_replace(tax, 'USD', '', 'gi'), '[$,\s]', '', 'g') END AS DOUBLE) END AS doc_tax_amount,
       CASE WHEN ok THEN TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(total, 'USD', '', 'gi'), '[$,\s]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN regexp_replace(regexp_replace(total, 'USD', '', 'gi'), '[$,\s]', '', 'g') END AS DOUBLE) END AS doc_total_amount,
       CASE WHEN ok AND regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_date AS DATE) END AS doc_due_date
FROM v
