"""Optimiser barrier that prevents an expensive expression from being evaluated repeatedly."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters reference ``column`` instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression into every predicate. It does not
    push one below a generator, and exploding a single-element array is the cheapest generator.
    """
    return explode(array(column))
