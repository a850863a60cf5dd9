"""Reconciliation checks comparing CRM, billing, ERP, ledger and FX data."""
