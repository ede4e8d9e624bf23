"""Column expressions for parsing, arithmetic and text normalization."""
