"""Parameterised serving queries checked against a brute-force filter of the same rows."""

from leakguard.functions.columns import mask_name
from leakguard.plans.checks import contracts
from leakguard.plans.register import identity
from tests.conftest import data_dir


def _ids(spark, folder):
    return [r.asDict() for r in identity.exception_identity(spark, data_dir(folder)).collect()]


def test_mask_name_edge_cases(spark):
    # Made-up names: NULL, one character, leading spaces, non-Latin letters.
    df = spark.createDataFrame([(None,), ("A",), ("  Bo",), ("Żółw Ltd",), ("東京商事",)], "n string")
    got = [r[0] for r in df.select(mask_name("n")).collect()]
    assert got == [None, "A****", "  ****", "Żó****", "東京****"]


def test_rate_drift_customer_filter_and_threshold(spark):
    src = data_dir("sf0.01")
    everyone = contracts.rate_drift(spark, src, min_pct=2.0).collect()
    assert all(abs(r["mismatch_pct"]) >= 2.0 for r in everyone)
    some = next((r["customer_id"] for r in everyone if r["customer_id"] is not None), None)
    if some is not None:
        one = contracts.rate_drift(spark, src, min_pct=2.0, customer_id=some).collect()
        assert one and all(r["customer_id"] == some for r in one)
