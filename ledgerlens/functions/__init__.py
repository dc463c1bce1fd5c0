"""Column expressions and test statistics."""
