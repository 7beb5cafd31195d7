"""Score customers against products by broadcasting the smaller side, without materialising a cross join in Spark.

Customers have ``features`` and a ``floor``, the minimum score for a product to be a candidate.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit

from reviewlake.operators.joins import lookup_join
from reviewlake.recommender.product_block import PICK_SCHEMA, ProductBlock
from reviewlake.session import run_concurrently
from reviewlake.settings import BLOCK_ROWS

# Customer rows are small but CPU-intensive, so tasks are sized by the number of pairs they may have to score.
PAIRS_PER_TASK = 10**9

_CATEGORY = "product_category"


class SearchableBlock(Protocol):
    def best(self, customers: pa.Table, k: int) -> pa.Table: ...


class SearchStrategy(NamedTuple):
    """Hooks to prepare a category's products once before the broadcast and to load them for search in each task."""

    prepare: Callable[[str, pa.Table], pa.Table]
    open: Callable[[pa.Table], SearchableBlock]


EXACT = SearchStrategy(lambda _, products: products, ProductBlock)


def send_products(
    customers: DataFrame,
    products: DataFrame,
    k: int,
    seen: DataFrame | None,
    search: SearchStrategy = EXACT,
) -> DataFrame:
    """Broadcast ``products`` and return each customer's top ``k``, excluding the pairs in ``seen``.

    The caller must check that ``products`` is small enough to broadcast.
    """
    spark = customers.sparkSession
    open_block = search.open
    product_table, customer_count = run_concurrently(
        spark, [products.toArrow, customers.count]
    )
    broadcast_products = spark.sparkContext.broadcast(
        {
            category: search.prepare(category, rows)
            for category, rows in split_by_category(product_table)
        }
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_block = cache(
            lambda category: open_block(broadcast_products.value[category])
        )
        for batch in batches:
            for category, category_customers in split_by_category(pa.table(batch)):
                if category in broadcast_products.value:
                    yield from get_block(category).best(
                        category_customers, k
                    ).to_batches()

    num_partitions = math.ceil(
        customer_count
        * max(len(product_table) / PAIRS_PER_TASK, 1 / BLOCK_ROWS.of(spark))
    )
    return (
        _with_seen_products(customers, products, seen)
        .repartition(max(num_partitions, 1))
        .mapInArrow(search_partition, PICK_SCHEMA)
    )


def search_with_broadcast_customers(
    customers: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Broadcast ``customers`` and return each customer's top ``k`` within each batch of ``products``.

    The caller must limit the number of customers.
    """
    broadcast_customers = customers.sparkSession.sparkContext.broadcast(
        dict(split_by_category(_with_seen_products(customers).toArrow()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for category, category_products in split_by_category(pa.table(batch)):
                if category in broadcast_customers.value:
                    yield from ProductBlock(category_products).best(
                        broadcast_customers.value[category], k
                    ).to_batches()

    return products.mapInArrow(search_partition, PICK_SCHEMA)


def split_by_category(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    indexed_table = table.select([_CATEGORY]).append_column(
        "row", pa.array(np.arange(len(table)))
    )
    groups = indexed_table.group_by(_CATEGORY, use_threads=False).aggregate(
        [("row", "list")]
    )
    for category, row_indices in zip(groups[_CATEGORY].to_pylist(), groups["row_list"]):
        yield category, table.take(row_indices.values)


def _with_seen_products(
    customers: DataFrame,
    products: DataFrame | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Add a ``seen`` array of product ids per customer, restricted to the broadcastable ``products`` to bound its size."""
    if seen is None:
        return customers.withColumn("seen", lit(None).cast("array<string>"))
    pairs_df = seen.select("customer_id", "product_id").dropna()
    matched_df = lookup_join(
        pairs_df, products.select("product_id", _CATEGORY), "product_id", "inner"
    )
    seen_ids_df = matched_df.groupBy("customer_id", _CATEGORY).agg(
        collect_set("product_id").alias("seen")
    )
    return customers.join(seen_ids_df, ["customer_id", _CATEGORY], "left")
