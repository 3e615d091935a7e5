"""Column expressions and supporting numeric helpers."""
