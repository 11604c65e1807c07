"""Column expressions: text normalization, strict parsing, UTC dates and sort keys."""
