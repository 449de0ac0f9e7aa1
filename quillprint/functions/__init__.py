"""Column expressions for text masking, term counting, strict JSON parsing and numeric operations."""
