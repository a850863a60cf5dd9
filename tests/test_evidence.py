from pyspark.sql import functions as F

from leakguard.plans.checks.receivables import ar_aging_analysis
from leakguard.plans.register.evidence import exception_evidence
from leakguard.plans.register.identity import exception_identity
from tests.conftest import data_dir
from tests.tables import write_tables


def test_each_aging_bucket_has_its_own_evidence(spark, tmp_path):
    # Two overdue invoices of one customer, made up for this test.
    invoices = [
        {"trx_id": n, "trx_number": f"INV-{n}", "customer_id": 5, "ar_status": "OP", "due_date": due, "amount_due_original": total, "amount_due_remaining": left}
        for n, due, total, left in ((1, "2025-11-05", 200, 150), (2, "2025-01-05", 900, 300))
    ]
    src = write_tables(spark, str(tmp_path), invoices=invoices)
    got = sorted((r["evidence_label"], r["left_value"], r["right_value"]) for r in exception_evidence(spark, src).collect())
    assert got == [("outstanding vs billed, bucket 61-90", "150.0", "200.0"), ("outstanding vs billed, bucket 90+", "300.0", "900.0")]


def test_every_exception_has_evidence_of_its_own_amount(spark):
    src = data_dir("sf0.01")
    found, ids = exception_evidence(spark, src), exception_identity(spark, src)
    assert found.select("exception_id").distinct().count() == ids.count()
    assert found.where("check_type <> 'doc_contract_mismatch'").count() == ids.where("check_type <> 'doc_contract_mismatch'").count()
    aging = found.where("check_type = 'ar_collection_risk'").join(ids.select("exception_id", "customer_id", "amount_at_risk"), "exception_id")
    assert aging.where(F.abs(F.col("left_value").cast("double") - F.col("amount_at_risk")) > 0.001).count() == 0
    assert aging.count() == ar_aging_analysis(spark, src).where("collection_risk = 'HIGH'").count()
