SELECT customer_id, CAST(count(*) AS BIGINT) AS account_count, list_sort(list(account_id)) AS account_ids,
       CAST(count(DISTINCT lower(nfc_normalize(trim(account_name, ' \t\n\r')))) AS BIGINT) AS name_variants,
       count(DISTINCT lower(nfc_normalize(trim(account_name, ' \t\n\r')))) = 1 AS same_name
FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
