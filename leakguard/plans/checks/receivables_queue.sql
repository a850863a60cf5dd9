-- Ranked collections queue over the per-customer collections view.
WITH o AS (
  SELECT *, date_diff('day', due_date, DATE '2026-01-15') AS days FROM invoices WHERE ar_status = 'OP' AND customer_id IS NOT NULL
),
b AS (
  SELECT *, CASE WHEN days <= 0 THEN 'Current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
                 WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket FROM o
),
p AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS open_invoices, sum(amount_due_remaining) AS total_outstanding,
         sum(amount_due_original) AS total_billed,
         sum(CASE WHEN bucket = 'Current' THEN amount_due_remaining ELSE 0.0 END) AS current_amount,
         sum(CASE WHEN bucket = '1-30' THEN amount_due_remaining ELSE 0.0 END) AS amount_1_30,
         sum(CASE WHEN bucket = '31-60' THEN amount_due_remaining ELSE 0.0 END) AS amount_31_60,
         sum(CASE WHEN bucket = '61-90' THEN amount_due_remaining ELSE 0.0 END) AS amount_61_90,
         sum(CASE WHEN bucket = '90+' THEN amount_due_remaining ELSE 0.0 END) AS amount_90_plus,
         CAST(max(days) AS INTEGER) AS oldest_days_past_due, max(due_date) AS last_due_date,
         sum(CASE WHEN amount_due_remaining < 0 THEN -amount_due_remaining ELSE 0.0 END) AS overpaid_amount
  FROM b GROUP BY customer_id
),
prof AS (
  SELECT customer_id, trim(account_name) AS account_name, credit_class
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY account_id) AS rn FROM accounts WHERE customer_id IS NOT NULL)
  WHERE rn = 1
),
v AS (
  SELECT p.customer_id, prof.account_name, prof.credit_class, p.open_invoices, p.total_outstanding, p.total_billed,
         p.current_amount, p.amount_1_30, p.amount_31_60, p.amount_61_90, p.amount_90_plus, p.oldest_days_past_due,
         p.last_due_date, p.overpaid_amount,
         CASE WHEN p.total_billed > 0 THEN round(p.total_outstanding / (p.total_billed / 365), 1) ELSE 0.0 END AS estimated_dso_days,
         CASE WHEN p.amount_61_90 + p.amount_90_plus > 0 THEN 'HIGH' WHEN p.amount_31_60 > 0 THEN 'MEDIUM' ELSE 'LOW' END AS collection_risk,
         CASE WHEN p.amount_90_plus > 0 THEN 'escalate_legal' WHEN p.amount_61_90 > 0 THEN 'payment_plan'
              WHEN p.amount_31_60 > 0 THEN 'call_customer' WHEN p.amount_1_30 > 0 THEN 'send_reminder' ELSE 'monitor' END AS recommended_action,
         p.amount_61_90 + p.amount_90_plus AS amount_at_risk
  FROM p LEFT JOIN prof USING (customer_id)
)
SELECT CAST(row_number() OVER (ORDER BY amount_at_risk DESC, total_outstanding DESC, customer_id) AS INTEGER) AS queue_rank, *
FROM v ORDER BY queue_rank
