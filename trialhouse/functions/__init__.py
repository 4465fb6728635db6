"""Column expressions for parsing and normalizing stored values."""
