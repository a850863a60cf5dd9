import datetime

from pyspark.sql import functions as F

from leakguard.functions import columns as C
from leakguard.functions import text as X
from leakguard.plans.checks.contracts import months_elapsed


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_aging_bucket_boundaries(spark):
    got = _one(spark, C.aging_bucket("d"), [(v,) for v in [-5, 0, 1, 30, 31, 60, 61, 90, 91]], "d int")
    assert got == ["Current", "Current", "1-30", "1-30", "31-60", "31-60", "61-90", "61-90", "90+"]


def test_money_text_and_parse(spark):
    assert _one(spark, C.money_text("a"), [(1234.5,), (0.125,), (2.0,), (1e7,)], "a double") == [
        "1234.50", "0.13", "2.00", "10000000.00"]
    texts = ["$1,234.50", "1234.50 USD", "USD 1,234.50", " $-99.10 ", "n/a", "", "1.2.3"]
    assert _one(spark, C.parse_money("t"), [(t,) for t in texts], "t string") == [1234.5, 1234.5, 1234.5, -99.1, None, None, None]


def test_period_names_round_trip(spark):
    got = _one(spark, C.month_period(C.period_month("p")), [("Mar-25",), ("Dec-23",), ("JAN-26",)], "p string")
    assert got == ["Mar-25", "Dec-23", "Jan-26"]


def test_months_elapsed_clamps_month_ends(spark):
    rows = [(datetime.date(2025, 1, 31),), (datetime.date(2025, 12, 15),), (datetime.date(2025, 12, 16),), (datetime.date(2026, 1, 15),)]
    got = _one(spark, months_elapsed("s", "2026-01-15"), rows, "s date")
    assert got == [11, 1, 0, 0]


def test_surrogate_key_is_deterministic_and_non_negative(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "x string, y int")
    keys = [r[0] for r in df.select(C.surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[1] != keys[2] and all(k >= 0 for k in keys)


def test_label_extraction_rules(spark):
    # Made-up document text layers.
    docs = [
        "INVOICE\nINVOICE NUMBER:  INV-1 \nTax: $5.00\nInvoice Number: INV-2",
        "  invoice number : A:B:C\nDue Date: 2025-02-30",
        "Bill To: Acme",
    ]
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    rows = df.select(
        X.label_value(F.col("t"), "Invoice Number").alias("n"),
        X.iso_date(X.label_value(F.col("t"), "Due Date")).alias("d"),
        X.has_label(F.col("t"), "Invoice Number").alias("h"),
    ).collect()
    assert [r["n"] for r in rows] == ["INV-1", "A:B:C", None]
    assert [r["d"] for r in rows] == [None, None, None]
    assert [r["h"] for r in rows] == [True, True, False]


def test_invalid_utf8_is_unreadable(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\xfeabc"),), (bytearray("Contract Number: CN-1".encode()),)], "c binary")
    got = [r[0] for r in df.select(X.utf8_text("c")).collect()]
    assert got == [None, "Contract Number: CN-1"]
