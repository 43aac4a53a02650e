"""Column expressions: missing values, dates, tokens, cluster paths and vectors."""
