SELECT circuit_id, usage_type, CAST(date_trunc('month', start_ts) AS DATE) AS usage_month,
       count(*) AS records, sum(quantity) AS total_quantity, sum(quantity * unit_rate) AS expected_amount,
       coalesce(sum(rated_amount), 0.0) AS rated_amount, count(*) FILTER (rated_amount IS NULL) AS unrated_records,
       max(received_ts) AS last_received_ts
FROM (SELECT DISTINCT * FROM usage_records WHERE mediation_status <> 'DUPLICATE_DETECTED')
GROUP BY ALL
