"""Batch jobs that read from the given paths or tables, apply operators, and write the results."""
