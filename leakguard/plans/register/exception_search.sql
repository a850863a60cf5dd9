-- depends: exception_identity
SELECT exception_id, check_type, reference_id, account_name, customer_id, amount_at_risk,
       CASE WHEN contains(lower(reference_id), '') THEN 'reference_id'
            WHEN contains(lower(account_name), '') THEN 'account_name'
            WHEN contains(lower(check_type), '') THEN 'check_type' END AS matched_in
FROM exception_identity
WHERE contains(lower(reference_id), '') OR contains(lower(account_name), '') OR contains(lower(check_type), '')
