-- depends: customer_names
SELECT i.trx_id, i.trx_number, i.customer_id, n.account_name, i.due_date, i.amount_due_original,
       -i.amount_due_remaining AS overpaid_amount
FROM invoices i LEFT JOIN customer_names n ON n.customer_id = i.customer_id
WHERE i.amount_due_remaining < 0
