"""Leakage by product, country and root cause: each exception shared out over the products behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import DEFAULT_AS_OF
from leakguard.operators.expectations import union_all
from leakguard.operators.materialize import cut_lineage
from leakguard.plans.register.register import register_rows
from leakguard.sources.tables import read_table

NO_PRODUCT, NO_COUNTRY = "NONE", "UNKNOWN"


def products_behind(spark: SparkSession, source_dir: str, exceptions: DataFrame) -> DataFrame:
    """(check_type, reference_id, product_code, amount) of the priced rows that each exception's reference leads to.

    Sources are cut down to the references of their check types before
    anything is summed.
    """
    quotes = read_table(spark, source_dir, "quote_lines").select("quote_line_id", "quote_id", "product_code", F.col("customer_price").alias("price"))
    contract_lines = read_table(spark, source_dir, "contract_lines").select("line_id", "contract_id", "product_code", F.col("total_price").alias("price"))
    contracts = read_table(spark, source_dir, "contracts").select("contract_id", "contract_number")
    invoices = read_table(spark, source_dir, "invoices").select("trx_id", "trx_number", F.col("customer_id").cast("string").alias("customer"), "ar_status")
    lines = (
        read_table(spark, source_dir, "invoice_lines").where(F.col("line_type") == "LINE")
        .select("line_id", "trx_id", "product_code", F.col("extended_amount").alias("price"))
    )
    references = exceptions.select("check_type", "reference_id").distinct()

    def traced(check_types: list[str], source: DataFrame, key: str, detail: DataFrame | None = None, on: str = "") -> DataFrame:
        wanted = references.where(F.col("check_type").isin(*check_types))
        found = source.join(wanted, source[key] == wanted["reference_id"])
        found = found if detail is None else found.join(detail, on)
        # Copies of an invoice line are identical, and its other sources have none.
        found = found.dropDuplicates(["check_type", "reference_id", "line_id"]) if "line_id" in found.columns else found
        priced = found.where(F.col("product_code").isNotNull())
        return priced.groupBy("check_type", "reference_id", "product_code").agg(F.sum(F.abs(F.coalesce("price", F.lit(0.0)))).alias("amount"))

    return union_all([
        traced(["contract_price_mismatch"], contract_lines, "line_id"),
        traced(["unauthorized_discount"], quotes, "quote_line_id"),
        traced(["expired_quote_active"], quotes, "quote_id"),
        traced(["doc_contract_mismatch"], contracts, "contract_number", contract_lines, "contract_id"),
        traced(["fx_rate_deviation", "doc_invoice_mismatch"], invoices, "trx_number", lines, "trx_id"),
        traced(["ar_collection_risk"], invoices.where(F.col("ar_status") == "OP"), "customer", lines, "trx_id"),
    ])


def leakage_by_product_region(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Amount at risk and exceptions per product, billing country and check type; amounts add up to the register's.

    An exception is shared out in proportion to the amounts of its products, evenly if all are 0.
    """
    register = cut_lineage(register_rows(spark, source_dir, as_of).select("check_type", "customer_id", "amount_at_risk", "reference_id"))
    accounts = read_table(spark, source_dir, "accounts").where(F.col("customer_id").isNotNull())
    country = accounts.groupBy("customer_id").agg(F.min(F.struct("account_id", "billing_country")).alias("a")).select("customer_id", "a.billing_country")
    products = products_behind(spark, source_dir, register)
    # At most as many entries as there are product codes.
    listed = products.groupBy("check_type", "reference_id").agg(
        F.collect_list(F.struct("product_code", "amount")).alias("products"), F.sum("amount").alias("total"))
    unknown = F.array(F.struct(F.lit(NO_PRODUCT).alias("product_code"), F.lit(0.0).alias("amount")))
    split = register.join(listed, ["check_type", "reference_id"], "left").join(country, "customer_id", "left").select(
        "check_type", F.coalesce("billing_country", F.lit(NO_COUNTRY)).alias("billing_country"), "amount_at_risk", "total",
        F.size(F.coalesce("products", unknown)).alias("n"), F.explode(F.coalesce("products", unknown)).alias("p"))
    share = F.when(F.col("total") > 0, F.col("p.amount") / F.col("total")).otherwise(1 / F.col("n"))
    return split.groupBy("p.product_code", "billing_country", "check_type").agg(
        F.count(F.lit(1)).alias("exceptions"), F.sum(F.coalesce("amount_at_risk", F.lit(0.0)) * share).alias("amount_at_risk"))
