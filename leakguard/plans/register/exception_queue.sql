-- depends: exception_identity
SELECT display_id AS exception_id, reference_id, account_name, check_type, severity, amount_at_risk, detection_method,
       source_table, customer_id, known_leakage_flag,
       row_number() OVER (ORDER BY amount_at_risk DESC NULLS LAST, exception_id) AS queue_position
FROM exception_identity
ORDER BY queue_position
LIMIT 50 OFFSET 0
