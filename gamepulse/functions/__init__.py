"""Column expressions: JSON typing, HTML text, cleaning rules and hashes."""
