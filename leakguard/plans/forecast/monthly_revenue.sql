SELECT CAST(date_trunc('month', trx_date) AS DATE) AS revenue_month, sum(entered_cr) AS actual_revenue,
       CAST(count(*) AS BIGINT) AS postings
FROM journal_lines WHERE account = '4000' AND trx_date IS NOT NULL GROUP BY 1
