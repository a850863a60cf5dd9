-- depends: leakage_register
SELECT check_type, severity, CAST(count(*) AS BIGINT) AS exceptions, sum(amount_at_risk) AS amount_at_risk,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, sum(amount_at_risk) / count(*) AS avg_amount_at_risk
FROM leakage_register GROUP BY check_type, severity
