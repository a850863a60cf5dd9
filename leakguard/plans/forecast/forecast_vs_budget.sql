-- depends: monthly_revenue
SELECT b.period_name, CAST(strptime('01-' || b.period_name, '%d-%b-%y') AS DATE) AS revenue_month, b.budget_amount,
       m.actual_revenue, m.actual_revenue - b.budget_amount AS variance,
       CASE WHEN b.budget_amount > 0 THEN round((m.actual_revenue - b.budget_amount) / b.budget_amount * 100, 2) END AS variance_pct
FROM budgets b LEFT JOIN monthly_revenue m ON m.revenue_month = CAST(strptime('01-' || b.period_name, '%d-%b-%y') AS DATE)
WHERE b.account = '4000'
