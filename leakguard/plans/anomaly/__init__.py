"""Anomaly model: exception features, a distributed isolation forest and composite scoring."""
