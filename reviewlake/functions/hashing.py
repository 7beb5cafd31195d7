"""Hash expressions for deterministic sampling and row fingerprinting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, expr, lit, md5, substring

SEED = 42


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """Hash the seed and key to an integer below 2^32, independent of row order, partitioning and task retries."""
    digest = md5(concat(lit(str(seed)), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def in_hash_sample(key: Column, fraction: Column | float, seed: int = SEED) -> Column:
    """Return true for a deterministic sample of approximately ``fraction`` of all keys."""
    return seeded_hash(key, seed) / 2**32 < fraction


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit fingerprint for comparing versions of a review without shuffling their text.

    Spark's hash skips nulls, so a null indicator for each of the ``columns`` is hashed as well.
    """
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
