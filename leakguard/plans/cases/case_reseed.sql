-- depends: leakage_register
SELECT md5(check_type || '|' || ref) AS case_key, check_type, ref AS reference_id, 'New' AS status,
       CAST(count(*) AS BIGINT) AS exceptions
FROM (SELECT check_type, COALESCE(reference_id, '') AS ref FROM leakage_register) GROUP BY check_type, ref
