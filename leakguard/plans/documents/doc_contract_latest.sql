-- depends: doc_contract_extract
WITH parsed AS (
  SELECT e.*, f.modification_time FROM doc_contract_extract e JOIN doc_files f ON f.path = e.file_name
  WHERE e.parse_succeeded AND e.doc_contract_number IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_contract_number ORDER BY modification_time DESC, file_name DESC) AS rn,
         count(*) OVER (PARTITION BY doc_contract_number) AS versions
  FROM parsed
)
SELECT doc_contract_number, file_name, modification_time, CAST(versions AS BIGINT) AS versions,
       doc_sla_tier, doc_term_months, doc_auto_renew, doc_status
FROM ranked WHERE rn = 1
