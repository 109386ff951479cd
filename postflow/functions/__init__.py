"""Column -> Column expressions: text handling, status parsing, split rules."""
