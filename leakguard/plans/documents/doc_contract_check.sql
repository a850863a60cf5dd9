-- depends: doc_contract_extract
WITH crm AS (
  SELECT c.contract_number AS db_contract_number, c.sla_tier AS db_sla_tier, c.term_months AS db_term_months,
         c.auto_renew AS db_auto_renew, c.status AS db_status, c.customer_id, a.account_name
  FROM contracts c LEFT JOIN accounts a ON a.account_id = c.account_id
),
j AS (
  SELECT e.file_name, e.parse_succeeded, e.doc_contract_number, e.doc_sla_tier, e.doc_term_months, e.doc_auto_renew,
         e.doc_status, crm.*,
         COALESCE(e.doc_sla_tier <> crm.db_sla_tier, FALSE) AS sla_mismatch,
         COALESCE(e.doc_term_months <> crm.db_term_months, FALSE) AS term_mismatch,
         COALESCE(e.doc_auto_renew <> crm.db_auto_renew, FALSE) AS auto_renew_mismatch,
         COALESCE(e.doc_status <> crm.db_status, FALSE) AS status_mismatch
  FROM doc_contract_extract e LEFT JOIN crm ON crm.db_contract_number = e.doc_contract_number
)
SELECT *, CAST(sla_mismatch::INT + term_mismatch::INT + auto_renew_mismatch::INT + status_mismatch::INT AS INTEGER) AS total_mismatches
FROM j
