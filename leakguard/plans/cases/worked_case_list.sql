-- depends: case_lifecycle_fold
SELECT CAST(row_number() OVER (ORDER BY updated_ts DESC NULLS LAST, case_key) AS INTEGER) AS list_position,
       case_key, check_type, reference_id, status, assignee, opened_ts, updated_ts
FROM case_lifecycle_fold ORDER BY list_position LIMIT 200
