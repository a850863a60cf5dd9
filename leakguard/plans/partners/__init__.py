"""Settlement with carriers and resellers."""
