"""Column expressions for parsing dirty source data and computing shared metrics."""
