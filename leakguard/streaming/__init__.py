"""Structured Streaming jobs: document and invoice-line ingest, case-event landing and case state."""
