-- depends: leakage_register
WITH r AS (
  SELECT *, CAST(CAST(round(amount_at_risk, 2) AS DECIMAL(38, 2)) AS VARCHAR) AS amount_text FROM leakage_register
),
o AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY check_type, customer_id, reference_id, source_table, amount_text
                                    ORDER BY COALESCE(account_name, ''), COALESCE(detection_method, '')) AS INTEGER) AS duplicate_ordinal
  FROM r
)
SELECT sha256(check_type || '||' || COALESCE(CAST(customer_id AS VARCHAR), '__NULL__') || '||' || COALESCE(reference_id, '__NULL__')
              || '||' || COALESCE(source_table, '__NULL__') || '||' || amount_text || '||' || CAST(duplicate_ordinal AS VARCHAR)) AS exception_id,
       md5(check_type || '|' || COALESCE(reference_id, '') || '|' || COALESCE(CAST(customer_id AS VARCHAR), '') || '|' || amount_text) AS display_id,
       duplicate_ordinal, check_type, severity, customer_id, account_name, amount_at_risk, source_table, detection_method,
       known_leakage_flag, reference_id
FROM o
