-- depends: monthly_usage_rollup
WITH m AS (
  SELECT circuit_id, usage_month, sum(expected_amount) AS u, sum(rated_amount) AS c FROM monthly_usage_rollup WHERE circuit_id IS NOT NULL GROUP BY ALL),
d AS (
  SELECT s.circuit_id, CAST(s.usage_month AS DATE) AS usage_month, m.u IS NOT NULL AS has, coalesce(m.u, 0) AS u, coalesce(m.c, 0) AS c
  FROM (SELECT circuit_id, unnest(generate_series(min(usage_month), max(usage_month), INTERVAL 1 MONTH)) AS usage_month FROM m GROUP BY circuit_id) s
  LEFT JOIN m ON m.circuit_id = s.circuit_id AND m.usage_month = s.usage_month),
w AS (
  SELECT *, row_number() OVER o AS n, avg(u) OVER y AS bu, avg(c) OVER y AS bc, stddev_samp(u) OVER y AS sd
  FROM d WINDOW o AS (PARTITION BY circuit_id ORDER BY usage_month), y AS (PARTITION BY circuit_id ORDER BY usage_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN sd <> 0 THEN (u - bu) / sd END AS z FROM w WHERE has AND n > 12),
f AS (SELECT *, coalesce(z > 1.5 AND u > 1.12 * bu AND c <= 1.12 * bc, FALSE) AS outgrown FROM z)
SELECT circuit_id, usage_month, u AS usage_value, bu AS usage_baseline, z AS usage_zscore, c AS charged_amount, bc AS charged_baseline, outgrown,
       CASE WHEN outgrown THEN greatest(u - c, 0) ELSE 0.0 END::DOUBLE AS amount_at_risk
FROM f
