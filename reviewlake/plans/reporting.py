"""Showing the first rows of a table in a job's log."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_rows(title: str, rows: DataFrame, limit: int = 50, width: int = 40) -> None:
    """Log up to ``limit`` rows, with values cut to ``width``. Nothing is computed if the log would discard it."""
    if log.isEnabledFor(logging.INFO):
        shown = (row.asDict().items() for row in rows.take(limit))
        lines = (
            ", ".join(f"{name}={value!s:.{width}}" for name, value in fields)
            for fields in shown
        )
        log.info("%s:\n  %s", title, "\n  ".join(lines) or "no rows")
