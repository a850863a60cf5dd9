-- depends: forecast_anomaly_flags
WITH c AS (
  SELECT count(*) AS n, count(DISTINCT revenue_month) AS months,
         count(*) FILTER (WHERE anomaly_status IN ('ABOVE_EXPECTED', 'BELOW_EXPECTED', 'NORMAL')) AS st,
         count(*) FILTER (WHERE sensitivity_flag IN ('ABOVE_EXPECTED', 'BELOW_EXPECTED', 'NORMAL', 'ELEVATED')) AS se
  FROM forecast_anomaly_flags
),
r AS (
  SELECT 'unique_revenue_month' AS check_name, n, months AS p FROM c
  UNION ALL SELECT 'anomaly_status_domain', n, st FROM c
  UNION ALL SELECT 'sensitivity_flag_domain', n, se FROM c
)
SELECT check_name, CAST(n AS BIGINT) AS observed_records, CAST(p AS BIGINT) AS passed_records,
       CAST(n - p AS BIGINT) AS failed_records, CASE WHEN n - p = 0 THEN 'GREEN' ELSE 'WARN' END AS status
FROM r
