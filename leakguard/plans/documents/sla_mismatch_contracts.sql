-- depends: doc_contract_check
SELECT file_name, db_contract_number, customer_id, account_name, doc_sla_tier, db_sla_tier, total_mismatches
FROM doc_contract_check WHERE sla_mismatch
