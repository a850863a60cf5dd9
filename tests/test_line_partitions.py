"""Billed lines stay spread over all shuffle partitions, so that no task holds more of them than its share."""

import pytest

from leakguard.plans.checks import contracts, service_bridge
from leakguard.session import shuffle_partitions
from leakguard.sources.tables import read_table
from tests.tables import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up lines: every contract line is billed for March once, number 0 twice; the extract repeats one row.
    lines = [
        {"line_id": i, "trx_id": i % 2, "line_number": 1, "line_type": "LINE", "contract_line_id": f"CL-{i % 40}",
         "quantity": 1, "unit_selling_price": 10.0, "extended_amount": 10.0 + i}
        for i in range(41)
    ]
    invoices = [{"trx_id": i, "period_start": "2025-03-01"} for i in range(2)]
    return write_tables(spark, str(tmp_path_factory.mktemp("lines")), invoice_lines=[*lines, lines[0]], invoices=invoices)


def test_duplicate_billing_check(spark, tables):
    found = contracts.duplicate_billing_check(spark, tables)
    assert [(r["contract_line_id"], r["billed_lines"], r["duplicate_amount"]) for r in found.collect()] == [("CL-0", 2, 10.0)]
    assert found.rdd.getNumPartitions() == shuffle_partitions(spark)


def test_billed_contract_lines(spark, tables):
    billed = contracts.billed_contract_lines(read_table(spark, tables, "invoice_lines"))
    assert billed.count() == 41
    assert billed.rdd.getNumPartitions() == shuffle_partitions(spark)


def test_bridged_lines(spark, tables):
    lines = service_bridge.one_row_per_line(read_table(spark, tables, "invoice_lines"))
    assert lines.count() == 41
    assert lines.rdd.getNumPartitions() == shuffle_partitions(spark)


def test_bridge_keeps_odd_lines(spark, tmp_path):
    # Made-up services and lines: services without circuit, product pair or contract, and lines that name no service, or one that does not exist.
    contracts = [{"contract_id": "C1", "customer_id": 1}, {"contract_id": "C2", "customer_id": None}]
    services = [
        {"line_id": "S1", "contract_id": "C1", "circuit_id": "K1", "product_code": "P1"},
        {"line_id": "S2", "contract_id": "C1", "circuit_id": None, "product_code": "P2"},
        {"line_id": "S3", "contract_id": "C2", "circuit_id": "K3", "product_code": "P1"},
        {"line_id": "S4", "contract_id": None, "circuit_id": "K4", "product_code": None},
        {"line_id": "S5", "contract_id": "C9", "circuit_id": "K4", "product_code": "P2"},
    ]
    line = {"line_type": "LINE", "trx_id": 7, "extended_amount": 1.0}
    lines = [
        line | {"line_id": 1, "contract_line_id": "S1", "customer_id": 2},
        line | {"line_id": 2, "contract_line_id": "gone", "circuit_id": "K3", "customer_id": 3},
        line | {"line_id": 3, "circuit_id": "K4", "customer_id": 1, "product_code": "P2"},
        line | {"line_id": 4, "circuit_id": "K4"},
        line | {"line_id": 5, "customer_id": 1, "product_code": None},
        line | {"line_id": 6, "line_type": "TAX", "contract_line_id": "S5"},
    ]
    src = write_tables(spark, str(tmp_path / "in"), contracts=contracts, contract_lines=services, invoice_lines=[*lines, *lines[:3]])
    found = service_bridge.service_instance_bridge(spark, src, location=str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 7, "S1", "C1", "K1", 1, "CONTRACT_LINE", True),
        (2, 7, "S3", "C2", "K3", 3, "CIRCUIT", False),
        (3, 7, "S2", "C1", "K4", 1, "PRODUCT", False),
        (4, 7, None, None, "K4", None, "UNRESOLVED", False),
        (5, 7, None, None, None, 1, "UNRESOLVED", False),
        (None, None, "S4", None, "K4", None, "NOT_BILLED", False),
        (None, None, "S5", "C9", "K4", None, "NOT_BILLED", False),
    ], key=str)


def test_bridge_without_lines(spark, tmp_path):
    src = write_tables(spark, str(tmp_path / "in"), contracts=[], contract_lines=[{"line_id": "S1"}], invoice_lines=[])
    found = service_bridge.service_instance_bridge(spark, src, location=str(tmp_path / "out"))
    assert [(r["contract_line_id"], r["match_method"]) for r in found.collect()] == [("S1", "NOT_BILLED")]
