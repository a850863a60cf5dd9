-- depends: discount_authorization_check
SELECT quote_id, customer_id, account_name, min(quote_expiration_date) AS quote_expiration_date,
       CAST(count(*) AS BIGINT) AS quote_lines, CAST(0.0 AS DOUBLE) AS amount_at_risk, 'rule_based' AS detection_method
FROM discount_authorization_check WHERE expired_quote_still_active
GROUP BY quote_id, customer_id, account_name
