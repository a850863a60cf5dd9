-- depends: exception_identity
SELECT exception_id, display_id, check_type, severity, CAST(NULL AS BIGINT) AS customer_id,
       CASE WHEN account_name IS NULL THEN NULL ELSE substring(account_name, 1, 2) || '****' END AS account_name,
       amount_at_risk, source_table, detection_method, known_leakage_flag, reference_id
FROM exception_identity
