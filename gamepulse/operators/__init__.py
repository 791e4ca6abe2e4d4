"""Generic DataFrame operators: dedupe, upsert, append-new, child rows, checks."""
