import pytest

from leakguard.plans.documents import checks, extract
from tests.compare import assert_matches_reference
from tests.conftest import data_dir

QUERIES = {
    "doc_contract_extract": extract.doc_contract_extract,
    "doc_invoice_extract": extract.doc_invoice_extract,
    "doc_contract_latest": extract.doc_contract_latest,
    "doc_contract_check": checks.doc_contract_check,
    "doc_invoice_check": checks.doc_invoice_check,
    "sla_mismatch_contracts": checks.sla_mismatch_contracts,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_document_job_matches_reference(spark, name, folder):
    src = data_dir(folder)
    assert_matches_reference(QUERIES[name](spark, src), src, name)
