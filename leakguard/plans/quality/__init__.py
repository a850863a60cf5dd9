"""Data-quality audits: volumes and key uniqueness, referential integrity, expectations, health gate."""
