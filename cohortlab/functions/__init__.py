"""Column expressions: text normalisation, value parsing, dates and statistics."""
