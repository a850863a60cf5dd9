"""Analyst case workflow: lifecycle fold, idempotent notes, status counts, KPIs and outcomes."""
