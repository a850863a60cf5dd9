import pytest
from pyspark.sql import functions as F

from leakguard.plans.register import identity, register, scorecard
from tests.conftest import data_dir

QUERIES = {
    "leakage_register": register.leakage_register,
    "exception_identity": identity.exception_identity,
    "customer_scorecard": scorecard.customer_scorecard,
}


def test_exception_ids_are_unique(spark):
    ids = identity.exception_identity(spark, data_dir("odd"))
    assert ids.count() == ids.select("exception_id").distinct().count()


def test_duplicate_ordinal_spreads_identical_rows(spark):
    # Many identical register rows: ordinals must be 1..n with no gaps or repeats.
    row = ("fx_rate_deviation", "MEDIUM", 7, "Acme", 12.345, "fx_rates", "rule_based", False, "INV-1")
    rows = [row] * 300 + [row[:3] + ("Acme B",) + row[4:]] * 5 + [(row[0], row[1], None, None, 1.0, None, None, False, None)] * 3
    df = spark.createDataFrame(rows, register.REGISTER_COLUMNS and
                               "check_type string, severity string, customer_id bigint, account_name string, amount_at_risk double, "
                               "source_table string, detection_method string, known_leakage_flag boolean, reference_id string")
    out = identity.identities_from_register(df)
    ords = sorted(r[0] for r in out.where(F.col("customer_id") == 7).select("duplicate_ordinal").collect())
    assert ords == list(range(1, 306))
    named = [r[0] for r in out.where((F.col("customer_id") == 7) & (F.col("account_name") == "Acme")).select("duplicate_ordinal").collect()]
    assert sorted(named) == list(range(1, 301))
    assert out.select("exception_id").distinct().count() == 308
