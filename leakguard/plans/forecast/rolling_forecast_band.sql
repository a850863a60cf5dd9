-- depends: monthly_revenue
WITH w AS (
  SELECT revenue_month, actual_revenue,
         avg(actual_revenue) OVER (ORDER BY revenue_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS f,
         stddev_samp(actual_revenue) OVER (ORDER BY revenue_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS s
  FROM monthly_revenue
)
SELECT revenue_month, actual_revenue, f AS forecast_revenue,
       CASE WHEN s IS NOT NULL THEN f + 1.2816 * s END AS forecast_upper_bound,
       CASE WHEN s IS NOT NULL THEN greatest(f - 1.2816 * s, 0.0) END AS forecast_lower_bound
FROM w
