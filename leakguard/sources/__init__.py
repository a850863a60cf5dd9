"""Readers and writers for the billing-assurance source tables."""

from leakguard.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
