"""Predefined queries. Each takes a Spark session and a data directory (see :mod:`reviewlake.sources.tables`).

The data directory is never modified. Queries that write tables, extracts or models use scratch directories under
``spark.checkpoint.dir``; the jobs in :mod:`reviewlake.plans` do the same work with configurable paths.
Each ``*_sql`` module defines the expected results of the corresponding queries in DuckDB SQL.
"""
