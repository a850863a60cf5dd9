"""One exception with a negative amount stops the job that writes the register, but none that reads exceptions."""

import pytest

from leakguard.plans import briefing, proactive
from leakguard.plans.cases import queries
from leakguard.plans.register import identity, register
from tests.tables import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up invoices in euro, one per customer, all billed at twice the market rate; the first has a negative amount.
    invoices = [
        {"trx_id": i, "trx_number": f"INV-{i}", "trx_date": "2025-03-03", "customer_id": i, "currency": "EUR", "trx_type": "INV",
         "complete_flag": "Y", "invoice_amount": 100.0 * i if i else -50.0, "tax_amount": 0.0, "applied_exchange_rate": 2.0,
         "period_start": "2025-03-01", "period_end": "2025-03-31", "due_date": "2025-04-02", "amount_due_original": 0.0,
         "amount_due_remaining": 0.0, "ar_status": "CL"}
        for i in range(25)
    ]
    accounts = [{"account_id": f"A{i}", "customer_id": i, "account_name": f"Customer {i}", "account_status": "Active"} for i in range(25)]
    rates = [{"from_currency": "EUR", "to_currency": "USD", "conversion_date": "2025-03-03", "conversion_rate": 1.0}]
    return write_tables(spark, str(tmp_path_factory.mktemp("negative")), invoices=invoices, accounts=accounts, fx_rates=rates)


def test_the_register_itself_stops(spark, tables):
    with pytest.raises(Exception, match="amount_at_risk_non_negative"):
        register.leakage_register(spark, tables).collect()


def test_the_negative_amount_is_kept(spark, tables):
    amounts = {r["reference_id"]: r["amount_at_risk"] for r in identity.exception_identity(spark, tables).collect()}
    assert amounts == {f"INV-{i}": 100.0 * i if i else -50.0 for i in range(25)}


@pytest.mark.parametrize("reader", [proactive.leakage_alerts, briefing.daily_briefing])
def test_summaries_are_made(spark, tables, reader):
    assert reader(spark, tables).count() > 0
