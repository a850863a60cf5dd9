SELECT q.quote_line_id, q.quote_id, q.account_id, a.customer_id, a.account_name, q.product_code,
       q.discount_pct AS applied_discount_pct, q.approved_discount_pct, q.quote_expiration_date, q.quote_status,
       COALESCE(q.discount_pct > q.approved_discount_pct, FALSE) AS unauthorized_discount,
       COALESCE(q.quote_status = 'Accepted' AND q.quote_expiration_date < DATE '2026-01-15', FALSE) AS expired_quote_still_active,
       CASE WHEN COALESCE(q.discount_pct > q.approved_discount_pct, FALSE)
            THEN q.customer_price * (q.discount_pct - q.approved_discount_pct) / 100 ELSE 0.0 END AS discount_overrun_amount,
       'rule_based' AS detection_method
FROM quote_lines q LEFT JOIN accounts a ON a.account_id = q.account_id
WHERE q.approved_discount_pct IS NOT NULL
