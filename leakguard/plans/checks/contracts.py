"""Contract-to-bill checks: price, completeness, drift, gaps, lags and duplicates.

Plan notes (scale): invoice lines are the largest table.  Every check that
groups invoice lines per contract line hash-partitions them once by
``contract_line_id``; de-duplication of repeated extract rows, the join to
the contract line and the per-line aggregate then reuse that partitioning,
so invoice lines cross the network once.  Contract lines have one row per
circuit, so no contract line key is hot even when one customer carries a
large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.functions.columns import as_of_date, billing_months
from leakguard.operators.expectations import Expectation, enforce
from leakguard.session import shuffle_partitions
from leakguard.sources.tables import read_table

PRICE_CHECK_EXPECTATIONS = [
    Expectation("customer_id_present", "customer_id IS NOT NULL", "warn"),
    Expectation("amount_at_risk_non_negative", "amount_at_risk >= 0", "warn"),
]


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """One row per invoice line, partitioned by contract line.

    Copies of an extract row are identical, so keeping one row per line_id
    is exact.  The explicit repartition lets the de-duplication and every
    later per-contract-line join/aggregate share one shuffle.  Each of them
    holds its task's lines in memory, several times over, so the number of
    partitions is given: adaptive execution would merge them to a few per
    executor, judging by their much smaller compressed size.
    """
    partitions = shuffle_partitions(lines.sparkSession)
    return lines.repartition(partitions, "contract_line_id").dropDuplicates(["contract_line_id", "line_id"])


def billed_contract_lines(invoice_lines: DataFrame) -> DataFrame:
    """Distinct 'LINE' invoice lines naming a contract line, partitioned by contract line."""
    return one_row_per_line(
        invoice_lines.where((F.col("line_type") == "LINE") & F.col("contract_line_id").isNotNull())
        .select("line_id", "trx_id", "contract_line_id", "quantity", "unit_selling_price", "extended_amount")
    )


def price_gap() -> tuple[F.Column, F.Column]:
    """(mismatch, under-billed amount) of a billed line joined to its contracted_price and billing months."""
    monthly, contracted = F.col("unit_selling_price") / F.col("months"), F.col("contracted_price")
    mismatch = F.coalesce(F.abs(monthly - contracted) > 0.01 * F.abs(contracted), F.lit(False))
    return mismatch, (contracted * F.col("months") - F.col("unit_selling_price")) * F.col("quantity")


def contracted_prices(contract_lines: DataFrame) -> DataFrame:
    return contract_lines.select(
        F.col("line_id").alias("contract_line_id"),
        "contract_id",
        "product_code",
        F.col("unit_price").alias("contracted_price"),
        billing_months("billing_frequency").alias("months"),
    )


def contract_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracted monthly price versus what invoice lines billed for each contract line.

    A billed line mismatches when its monthly-equivalent price differs from
    the contracted unit price by more than 1%.  ``under_billed`` sizes the
    gap over mismatched lines; only positive gaps are at risk.
    """
    lines = read_table(spark, source_dir, "contract_lines")
    contracts = read_table(spark, source_dir, "contracts")
    billed = billed_contract_lines(read_table(spark, source_dir, "invoice_lines"))

    priced = billed.join(contracted_prices(lines), "contract_line_id")
    mismatch, gap = price_gap()
    per_line = priced.groupBy("contract_line_id", "contract_id", "product_code", "contracted_price").agg(
        F.count("line_id").alias("billed_lines"),
        F.count_if(mismatch).alias("mismatched_lines"),
        F.coalesce(F.sum(F.when(mismatch, gap)), F.lit(0.0)).alias("under_billed"),
    )
    out = per_line.join(
        contracts.select("contract_id", "contract_number", "customer_id"), "contract_id", "left"
    ).select(
        F.col("contract_line_id").alias("line_id"),
        "contract_number",
        "customer_id",
        "product_code",
        "contracted_price",
        F.col("billed_lines").cast("bigint"),
        F.col("mismatched_lines").cast("bigint"),
        F.round("under_billed", 2).alias("under_billed"),
        F.when(F.col("mismatched_lines") > 0, "MISMATCH").otherwise("CLEAN").alias("reconciliation_status"),
        F.greatest(F.round("under_billed", 2), F.lit(0.0)).alias("amount_at_risk"),
        F.lit("rule_based").alias("detection_method"),
    )
    return enforce(out, "contract_price_check", PRICE_CHECK_EXPECTATIONS)


def completeness_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracted and latest-billed price per contract line with status, customer and product."""
    lines = read_table(spark, source_dir, "contract_lines")
    contracts = read_table(spark, source_dir, "contracts")
    invoices = read_table(spark, source_dir, "invoices").select("trx_id", "trx_date")
    inv_lines = read_table(spark, source_dir, "invoice_lines")

    # Latest billed line per contract line: greatest invoice date, then line id.
    # max(struct) is insensitive to repeated copies, so no de-duplication pass.
    billed = (
        inv_lines.where((F.col("line_type") == "LINE") & F.col("contract_line_id").isNotNull())
        .select("line_id", "trx_id", "contract_line_id", "unit_selling_price")
        .join(invoices, "trx_id", "left")
        .groupBy("contract_line_id")
        .agg(F.max(F.struct("trx_date", "line_id", "unit_selling_price")).alias("latest"))
        .select("contract_line_id", F.col("latest.trx_date").alias("last_billed_date"),
                F.col("latest.unit_selling_price").alias("billed_price"))
    )
    known = lines.join(contracts.select("contract_id", "status", "customer_id"), "contract_id", "left").select(
        F.col("line_id").alias("known_line_id"),
        "product_code",
        "customer_id",
        F.col("unit_price"),
        billing_months("billing_frequency").alias("months"),
        F.coalesce(F.col("status") == "Activated", F.lit(False)).alias("activated"),
    )
    j = billed.join(known, billed.contract_line_id == known.known_line_id, "full_outer").where(
        F.col("contract_line_id").isNotNull() | F.col("activated")
    )
    has_billed = F.col("contract_line_id").isNotNull()
    has_contracted = F.coalesce(F.col("activated"), F.lit(False))
    billed_unit = F.when(
        F.col("known_line_id").isNull(), F.col("billed_price")
    ).otherwise(F.col("billed_price") / F.col("months"))
    contracted = F.when(has_contracted, F.col("unit_price"))
    pct = F.when(
        F.col("has_billed") & F.col("has_contracted") & (F.col("unit_price") != 0),
        F.round(100 * (F.col("billed_unit_price") - F.col("contracted_unit_price")) / F.col("contracted_unit_price"), 2),
    )
    return (
        j.select(
            F.coalesce("contract_line_id", "known_line_id").alias("contract_line_id"),
            has_billed.alias("has_billed"),
            has_contracted.alias("has_contracted"),
            contracted.alias("contracted_unit_price"),
            F.when(has_billed, billed_unit).alias("billed_unit_price"),
            "last_billed_date",
            "customer_id",
            "product_code",
            "unit_price",
        )
        .withColumn("mismatch_pct", pct)
        .withColumn(
            "completeness_status",
            F.when(~F.col("has_billed"), "MISSING_ERP")
            .when(~F.col("has_contracted"), "MISSING_SALESFORCE")
            .when(F.coalesce(F.abs("mismatch_pct") > 1, F.lit(False)), "MISMATCH")
            .otherwise("MATCH"),
        )
    )


def contract_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class every activated or billed contract line as matched, mismatched or missing on one side."""
    return completeness_rows(spark, source_dir).select(
        "contract_line_id",
        "completeness_status",
        "contracted_unit_price",
        "billed_unit_price",
        "mismatch_pct",
        "last_billed_date",
    )


def rate_drift(spark: SparkSession, source_dir: str, min_pct: float = 5.0, customer_id: int | None = None) -> DataFrame:
    """Contract lines whose latest billed monthly price drifts at least ``min_pct`` percent."""
    rows = completeness_rows(spark, source_dir).where(
        (F.col("completeness_status") == "MISMATCH") & (F.abs("mismatch_pct") >= F.lit(float(min_pct)))
    )
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == F.lit(customer_id))
    return rows.select(
        "contract_line_id",
        "customer_id",
        "product_code",
        "contracted_unit_price",
        "billed_unit_price",
        "mismatch_pct",
        F.when(F.col("mismatch_pct") > 0, "OVER").otherwise("UNDER").alias("drift_direction"),
    )


def active_contract_lines(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lines = read_table(spark, source_dir, "contract_lines")
    contracts = read_table(spark, source_dir, "contracts")
    d = as_of_date(as_of)
    active = contracts.where(
        (F.col("status") == "Activated")
        & (F.col("start_date") <= d)
        & (F.col("end_date").isNull() | (F.col("end_date") >= d))
    ).select("contract_id", "contract_number", "customer_id", "start_date")
    return lines.join(active, "contract_id")


def months_elapsed(start: str, as_of: str) -> F.Column:
    """Whole calendar months from ``start`` to the as-of date (month-end starts clamp)."""
    d = as_of_date(as_of)
    m = (F.year(d) - F.year(start)) * 12 + (F.month(d) - F.month(start))
    m = F.when(F.add_months(F.col(start), m) > d, m - 1).otherwise(m)
    return F.greatest(m, F.lit(0))


def order_to_bill_gaps(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active contracted lines that no invoice line has billed with a positive amount."""
    billed = (
        read_table(spark, source_dir, "invoice_lines")
        .where((F.col("line_type") == "LINE") & (F.col("extended_amount") > 0) & F.col("contract_line_id").isNotNull())
        .select("contract_line_id")
    )
    active = active_contract_lines(spark, source_dir, as_of)
    gaps = active.join(billed, active.line_id == billed.contract_line_id, "left_anti")
    expected = F.round(F.col("unit_price") * F.col("quantity"), 2)
    return gaps.select(
        "line_id",
        "contract_id",
        "contract_number",
        "customer_id",
        "product_code",
        "circuit_id",
        expected.alias("expected_monthly"),
        months_elapsed("start_date", as_of).cast("int").alias("months_active"),
    ).withColumn("amount_at_risk", F.round(F.col("expected_monthly") * F.col("months_active"), 2))


def billing_start_lag(spark: SparkSession, source_dir: str, max_lag_days: int = 45) -> DataFrame:
    """Delivered lines whose first billed period starts more than ``max_lag_days`` after contract start."""
    invoices = read_table(spark, source_dir, "invoices").select("trx_id", "period_start")
    first = (
        read_table(spark, source_dir, "invoice_lines")
        .where((F.col("line_type") == "LINE") & (F.col("extended_amount") > 0) & F.col("contract_line_id").isNotNull())
        .select("trx_id", "contract_line_id")
        .join(invoices, "trx_id")
        .groupBy("contract_line_id")
        .agg(F.min("period_start").alias("first_billed"))
    )
    lines = read_table(spark, source_dir, "contract_lines").select("line_id", "contract_id", "unit_price", "quantity")
    contracts = read_table(spark, source_dir, "contracts").select("contract_id", "contract_number", "customer_id", "start_date")
    j = lines.join(contracts, "contract_id").join(first, F.col("line_id") == F.col("contract_line_id"))
    lag = F.datediff("first_billed", "start_date")
    return (
        j.withColumn("lag_days", lag.cast("int"))
        .where(F.col("lag_days") > F.lit(int(max_lag_days)))
        .select(
            "line_id",
            "contract_number",
            "customer_id",
            "start_date",
            "first_billed",
            "lag_days",
            F.round(F.col("unit_price") * F.col("quantity") * F.col("lag_days") / 30, 2).alias("unbilled_estimate"),
        )
    )


def duplicate_billing_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract lines billed more than once for the same billing month.

    Lines join their invoice on trx_id first; one repartition by contract
    line then serves both the de-duplication of repeated extract rows and
    the (contract line, month) aggregate.
    """
    invoices = read_table(spark, source_dir, "invoices").select("trx_id", F.col("period_start").alias("billing_month"))
    billed = one_row_per_line(
        read_table(spark, source_dir, "invoice_lines")
        .where((F.col("line_type") == "LINE") & F.col("contract_line_id").isNotNull())
        .select("line_id", "trx_id", "contract_line_id", "extended_amount")
        .join(invoices, "trx_id")
    )
    return (
        billed.groupBy("contract_line_id", "billing_month")
        .agg(
            F.count("line_id").alias("billed_lines"),
            F.countDistinct("trx_id").alias("invoices"),
            F.sum("extended_amount").alias("billed_amount"),
            F.max("extended_amount").alias("largest"),
        )
        .where(F.col("billed_lines") >= 2)
        .select(
            "contract_line_id",
            "billing_month",
            F.col("billed_lines").cast("bigint"),
            F.col("invoices").cast("bigint"),
            "billed_amount",
            (F.col("billed_amount") - F.col("largest")).alias("duplicate_amount"),
        )
    )
