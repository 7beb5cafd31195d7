"""Making tasks and jobs fail at a chosen moment."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(rows: DataFrame) -> DataFrame:
    """The same rows, from tasks whose first attempt fails after it has delivered them."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This executor is lost on purpose.")

    return rows.mapInArrow(fail_once, rows.schema)


@contextmanager
def killed_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Expect the block to die just before the ``call``-th call of a method."""
    original, calls = getattr(owner, method), count(1)

    def die_or_run(*arguments, **options):
        if next(calls) == call:
            raise RuntimeError("killed on purpose")
        return original(*arguments, **options)

    with patch.object(owner, method, die_or_run), pytest.raises(
        Exception, match="killed on purpose"
    ):
        yield
