"""Column expressions: exact percentages, strict parsers and string helpers."""
