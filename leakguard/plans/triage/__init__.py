"""Triage decisions: priority scores, tiers, confidence, routing and recovery plans."""
