"""Broadcast and salted joins between a large table and a lookup table of any size, with handling for key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from reviewlake.functions.hashing import SEED
from reviewlake.functions.stats import total
from reviewlake.settings import BROADCAST_BYTES, HOT_KEY_ROWS, ConfigLimit
from reviewlake.workspace import checkpoint

# Only the most frequent keys are salted. Any other key accounts for under 1/10,000 of the rows and joins unsalted.
MAX_SALTED_KEYS = 10_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 1_000

_WORD_BYTES = 8


def fits_broadcast(df: DataFrame, limit: ConfigLimit = BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. This evaluates ``df``, so checkpoint it first if expensive."""
    return df.agg(total(estimate_row_bytes(df))).collect()[0][0] <= limit.of(
        df.sparkSession
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(_estimate_field_bytes(field) for field in df.schema)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per join key. ``how`` is inner, left, semi or anti.

    A small lookup table is broadcast. Otherwise hot keys are salted to spread their rows over enough tasks,
    and only those keys' lookup rows are replicated. Either side may be evaluated twice, for size estimation or
    sampling, so checkpoint expensive inputs.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    return shuffle_join(df, lookup_df, join_keys, how)


def shuffle_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run the salted join of :func:`lookup_join` for a lookup table already known to be too expensive to broadcast."""
    hot_key_salts = broadcast(_compute_hot_key_salts(df, join_keys))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            side_df.withColumn("_key", xxhash64(*join_keys))
            .join(hot_key_salts, "_key", "left")
            .fillna(1, "_salts")
        )
        return with_salt_counts.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, pmod(spark_partition_id(), "_salts"))
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _compute_hot_key_salts(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    sampled_keys = df.select(xxhash64(*join_keys).alias("_key")).sample(fraction, SEED)
    salt_counts = sampled_keys.groupBy("_key").agg(
        ceil(count("*") / (fraction * hot_key_threshold)).cast("int").alias("_salts")
    )
    return checkpoint(
        salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_SALTED_KEYS)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return _WORD_BYTES + coalesce(octet_length(field.name), lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        element_bytes = (
            4 if isinstance(data_type.elementType, FloatType) else _WORD_BYTES
        )
        return _WORD_BYTES + element_bytes * coalesce(array_size(field.name), lit(0))
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        raise TypeError(
            f"Cannot measure column {field.name} of type {data_type.simpleString()}"
        )
    return lit(_WORD_BYTES)
