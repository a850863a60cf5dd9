-- depends: leakage_register, case_lifecycle_fold
WITH r AS (SELECT check_type, coalesce(reference_id, '') AS ref, count(*) AS n, coalesce(sum(amount_at_risk), 0) AS amount FROM leakage_register GROUP BY ALL)
SELECT f.case_key, f.check_type, f.reference_id, f.updated_ts AS recovered_ts, f.recovered_amount, coalesce(r.n, 0) AS exceptions,
       CAST(coalesce(r.amount, 0) AS DOUBLE) AS amount_still_at_risk,
       CASE WHEN r.n > 0 THEN 'STILL_LEAKING' WHEN f.recovered_amount IS NULL THEN 'NO_AMOUNT' ELSE 'CONFIRMED' END AS verdict
FROM case_lifecycle_fold f LEFT JOIN r ON r.check_type = f.check_type AND r.ref = coalesce(f.reference_id, '') WHERE f.status = 'Recovered'
