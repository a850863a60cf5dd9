-- Trimmed name of the lowest account_id per golden customer.
SELECT customer_id, trim(account_name) AS account_name
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY account_id) AS rn
      FROM accounts WHERE customer_id IS NOT NULL)
WHERE rn = 1
