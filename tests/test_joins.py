"""Tests for lookup joins with small lookup tables, large lookup tables and skewed join keys."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from reviewlake.operators.joins import fits_broadcast, lookup_join
from reviewlake.session import session_defaults
from reviewlake.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.builders import make_df
from tests.compare import assert_same_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and a few have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 97 != 0, col("id") % 500)
    return spark.range(4_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    entries = [
        (0, "second"),
        (None, "none"),
        *((key, f"name {key}") for key in range(400)),
    ]
    return make_df(spark, entries, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_lookup_join_matches_native_join(rows, lookup, set_limit, how, broadcast_bytes):
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    set_limit(HOT_KEY_ROWS, 100)
    assert_same_rows(
        lookup_join(rows, lookup, "key", how), rows.join(lookup, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, rows, lookup, set_limit):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(HOT_KEY_ROWS, 100)
    with session_defaults(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(rows, lookup, "key", "semi").withColumn(
            "task", spark_partition_id()
        )
        rows_per_partition = dict(
            joined_df.filter("key = 0").groupBy("task").count().collect()
        )
    assert sum(rows_per_partition.values()) == 2_000
    assert max(rows_per_partition.values()) <= 1_000


def test_fits_broadcast_uses_byte_size_not_row_count(spark, set_limit):
    set_limit(BROADCAST_BYTES, 1_000)
    schema = "text string, vector array<float>"
    assert fits_broadcast(
        make_df(spark, [(None, None), ("x" * 400, [0.0] * 100)], schema)
    )
    assert not fits_broadcast(make_df(spark, [("é" * 500, None)], schema))
    assert not fits_broadcast(make_df(spark, [(None, [0.0] * 250)], schema))
