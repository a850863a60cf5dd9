-- depends: exception_identity, customer_scorecard
SELECT e.exception_id, e.check_type, e.severity, e.customer_id, e.account_name, e.amount_at_risk, e.reference_id,
       e.detection_method, s.composite_health_score, s.risk_tier, s.price_accuracy_score, s.discount_compliance_score,
       s.collection_efficiency_score, s.doc_consistency_score, s.total_amount_at_risk, s.total_exceptions
FROM exception_identity e LEFT JOIN customer_scorecard s ON s.customer_id = e.customer_id
