-- depends: case_lifecycle_fold
WITH s(status, ord) AS (VALUES ('New', 0), ('Investigating', 1), ('Recovering', 2), ('Recovered', 3), ('WrittenOff', 4))
SELECT s.status, CAST(count(f.case_key) AS BIGINT) AS cases
FROM s LEFT JOIN case_lifecycle_fold f ON f.status = s.status AND regexp_full_match(f.case_key, '[0-9a-f]{32}')
GROUP BY s.status, s.ord ORDER BY s.ord
