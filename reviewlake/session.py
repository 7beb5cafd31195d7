"""Helpers for creating a SparkSession and for working with a caller-owned session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Settings shared by all jobs. Disabling DataFrame debugging avoids a call stack inspection per column expression.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(job_name: str, enable_ui: bool = False) -> SparkSession:
    """Get or create the SparkSession for a job. The Spark UI is disabled unless ``enable_ui`` is set.

    Master, storage endpoint, credentials and ``spark.checkpoint.dir`` are deliberately not set here: they come
    from ``spark-submit`` or ``spark-defaults.conf``.
    """
    settings = {**SESSION_SETTINGS, "spark.ui.enabled": enable_ui}
    return (
        SparkSession.builder.appName(f"reviewlake-{job_name}")
        .config(map=settings)
        .getOrCreate()
    )


def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    return _temporary_conf(
        spark, settings, {key: spark.conf.get(key, None) for key in settings}
    )


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like :func:`session_settings`, but skip keys that are already set on the session."""
    return _temporary_conf(
        spark,
        defaults,
        {key: None for key in defaults if spark.conf.get(key, None) is None},
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


@contextmanager
def _temporary_conf(
    spark: SparkSession, values: Mapping[str, object], earlier: Mapping[str, str | None]
) -> Iterator[None]:
    for key in earlier:
        spark.conf.set(key, str(values[key]))
    try:
        yield
    finally:
        for key, previous_value in earlier.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
