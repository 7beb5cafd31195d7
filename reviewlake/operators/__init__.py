"""DataFrame transformations: generic operators, data quality checks and review metrics."""
