"""leakguard: billing-leakage reconciliation on Spark.

The package reconciles contract, quote, invoice, receivable, exchange-rate,
revenue-schedule, ledger and document data, unions every mismatch into one
exception register, scores customers and exceptions, audits data quality,
flags unusual revenue months and serves the triage queue and recovery
recommendations -- all as Spark DataFrame plans.

Every public query is a function ``name(spark, source_dir, **params)`` that
returns a lazy DataFrame; nothing is collected to the Spark driver.
"""

import sys

from pyspark import cloudpickle

DEFAULT_AS_OF = "2026-01-15"

# Ship this package's functions (pandas UDFs, grouped-map functions) by value,
# so Python workers need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_AS_OF"]
