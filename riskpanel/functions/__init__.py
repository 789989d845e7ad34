"""Column expressions for validation, row-wise arithmetic, hashing, aggregation and smoothing."""
