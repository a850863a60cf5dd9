-- depends: case_lifecycle_fold
WITH l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines WHERE line_type = 'LINE' ORDER BY line_id),
b AS (SELECT l.*, CAST(date_trunc('month', i.period_start) AS DATE) AS m FROM l JOIN invoices i ON i.trx_id = l.trx_id),
p AS (
  SELECT b.m, (c.unit_price * c.k - b.unit_selling_price) * b.quantity AS gap
  FROM b JOIN (SELECT *, CASE billing_frequency WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 WHEN 'Annual' THEN 12 END AS k FROM contract_lines) c ON c.line_id = b.contract_line_id
  WHERE abs(b.unit_selling_price / c.k - c.unit_price) > 0.01 * abs(c.unit_price)),
e AS (
  SELECT *, count(rated_amount) OVER s AS charged, min(CASE WHEN mediation_status <> 'DUPLICATE_DETECTED' THEN usage_id END) OVER s AS first_id
  FROM (SELECT DISTINCT * FROM usage_records) WINDOW s AS (PARTITION BY circuit_id, usage_type, start_ts, quantity)),
u AS (SELECT CAST(date_trunc('month', start_ts) AS DATE) AS m, sum(round(quantity * unit_rate, 2)) AS amount FROM e WHERE charged = 0 AND usage_id = first_id GROUP BY 1),
g AS (
  SELECT c.start_date, date_diff('day', c.start_date, min(i.period_start)) AS lag
  FROM contract_lines cl JOIN contracts c ON c.contract_id = cl.contract_id
  JOIN invoice_lines x ON x.contract_line_id = cl.line_id AND x.line_type = 'LINE' AND x.extended_amount > 0
  JOIN invoices i ON i.trx_id = x.trx_id GROUP BY cl.line_id, c.start_date),
lag AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS m, avg(lag) AS days FROM g GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', updated_ts) AS DATE) AS m, count(*) AS n, sum(coalesce(recovered_amount, 0)) AS amount FROM case_lifecycle_fold WHERE status = 'Recovered' GROUP BY 1),
t AS (
  SELECT m AS kpi_month, sum(extended_amount) AS billed_amount,
         CAST(coalesce((SELECT sum(gap) FROM p WHERE p.m = b.m AND gap > 0), 0) AS DOUBLE) AS under_billed_amount,
         CAST(coalesce((SELECT amount FROM u WHERE u.m = b.m), 0) AS DOUBLE) AS unbilled_usage_amount
  FROM b GROUP BY m)
SELECT t.*, CASE WHEN billed_amount + under_billed_amount + unbilled_usage_amount <> 0
                 THEN (under_billed_amount + unbilled_usage_amount) / (billed_amount + under_billed_amount + unbilled_usage_amount) END AS leakage_rate,
       lag.days AS days_to_bill, coalesce(r.n, 0) AS recovered_cases, CAST(coalesce(r.amount, 0) AS DOUBLE) AS recovered_amount
FROM t LEFT JOIN lag ON lag.m = t.kpi_month LEFT JOIN r ON r.m = t.kpi_month
