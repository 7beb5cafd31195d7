"""Column expressions composed from Spark's built-in functions. None of them raises on malformed values."""
