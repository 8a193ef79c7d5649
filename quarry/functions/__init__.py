"""Column expressions and per-page HTML helpers."""
