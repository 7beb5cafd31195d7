"""Top-k product recommendations per customer.

Each customer gets up to ``k`` rows of ``product_category``, ``customer_id``, ``place`` (1-based), ``product_id`` and
``score``.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnull,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from reviewlake.functions.hashing import SEED
from reviewlake.functions.vectors import dot, to_matrix
from reviewlake.operators.joins import fits_broadcast, estimate_row_bytes
from reviewlake.operators.numbering import add_row_numbers
from reviewlake.recommender.clusters import ClusteredBlock, cluster_products
from reviewlake.recommender.matching import (
    EXACT,
    SearchStrategy,
    split_by_category,
    search_with_broadcast_customers,
    send_products,
)
from reviewlake.recommender.model import Recommender
from reviewlake.recommender.product_block import SLACK
from reviewlake.settings import BLOCK_ROWS, BROADCAST_BYTES
from reviewlake.workspace import checkpoint, stage

LIST_LENGTH = 10
TARGET_RECALL = 0.95

# Number of sampled customers whose exact results are used to calibrate the depth of the approximate search.
PANEL_CUSTOMERS = 1_000

_CUSTOMER = ["product_category", "customer_id"]
_PRODUCT = ["product_category", "product_id"]


def top_products(
    model: Recommender,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    search: SearchStrategy = EXACT,
) -> DataFrame:
    """Return each customer's top ``k`` products, breaking ties by product id. The search is exact by default.

    Pairs of ``customer_id`` and ``product_id`` in ``seen`` are excluded. The catalogue is broadcast whole if it fits
    the broadcast limit, and in chunks otherwise.
    """
    customers, products = _select_factors(model)
    if fits_broadcast(products):
        return send_products(customers, products, k, seen, search)
    norm = sqrt(dot("features", "features", model.rank))
    return _search_by_descending_norm(
        customers.withColumn("length", norm),
        products.withColumn("length", norm),
        k,
        seen,
        search,
    )


def top_products_for_first_customers(
    model: Recommender, count: int, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the exact top ``k`` for the ``count`` customers with the smallest ids, without shuffling the catalogue."""
    return _best(
        search_with_broadcast_customers(
            *_select_factors(model.for_first_customers(count)), k
        ),
        k,
    )


def approximate_top_products(
    model: Recommender, k: int = LIST_LENGTH, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each customer's approximate top ``k`` with exact scores, targeting a recall of at least ``recall``."""
    sample_df = model.customers.orderBy(
        xxhash64("customer_id", lit(SEED)), *_CUSTOMER
    ).limit(PANEL_CUSTOMERS)
    sample_vectors = {
        category: to_matrix(rows["features"])
        for category, rows in split_by_category(sample_df.toArrow())
    }
    empty_sample = np.empty((0, model.rank))
    search = SearchStrategy(
        lambda category, products: cluster_products(
            products, sample_vectors.get(category, empty_sample), k, recall
        ),
        ClusteredBlock,
    )
    return top_products(model, k, search=search)


def nest_recommendations(top_k_df: DataFrame) -> DataFrame:
    """Collect top-k rows with dense ids into one row per customer with an ordered ``recommendations`` array."""
    entry = struct("int_product_id", col("score").cast("float").alias("rating"))
    return top_k_df.groupBy("customer_id", "int_customer_id").agg(
        F.count("*").cast("int").alias("list_length"),
        sort_array(collect_list(struct("place", entry.alias("entry"))))["entry"].alias(
            "recommendations"
        ),
    )


def _select_factors(model: Recommender) -> tuple[DataFrame, DataFrame]:
    customers = model.customers.select(
        *_CUSTOMER, "features", lit(None).cast("double").alias("floor")
    )
    return customers, model.products.select(*_PRODUCT, "features")


def _search_by_descending_norm(
    customers: DataFrame,
    products: DataFrame,
    k: int,
    seen: DataFrame | None,
    search: SearchStrategy,
) -> DataFrame:
    """Broadcast and search the products in chunks, in order of descending norm.

    A score is at most the product's norm times the customer's (Teflioudi, Gemulla and Mykytiuk, 2015). Each chunk
    raises the customers' score thresholds, and a customer is finished once no remaining product can reach theirs.
    """
    spark, (ranked_df, product_count) = products.sparkSession, add_row_numbers(
        products, [desc("length"), *_PRODUCT], "position"
    )
    ranked_df = stage(ranked_df)
    max_row_bytes = ranked_df.agg(F.max(estimate_row_bytes(products))).collect()[0][0]
    chunk_size = max(BLOCK_ROWS.of(spark), BROADCAST_BYTES.of(spark) // max_row_bytes)
    max_norm_by_offset = dict(
        ranked_df.filter(col("position") % chunk_size == 0)
        .select("position", "length")
        .collect()
    )

    finished_dfs, pending_dfs = [], []
    for offset in range(0, product_count, chunk_size):
        chunk_df = ranked_df.filter(
            col("position").between(offset, offset + chunk_size - 1)
        ).select(*_PRODUCT, "features")
        candidates_df = send_products(customers, chunk_df, k, seen, search)
        top_k_df = checkpoint(
            _best(reduce(DataFrame.union, pending_dfs, candidates_df), k)
        )
        if offset + chunk_size >= product_count:
            break
        thresholds_df = top_k_df.filter(col("place") == k).select(
            *_CUSTOMER, col("score").alias("floor")
        )
        can_improve = isnull("floor") | (
            col("length") * max_norm_by_offset[offset + chunk_size] * (1 + SLACK)
            >= col("floor")
        )
        customers = checkpoint(
            customers.drop("floor")
            .join(thresholds_df, _CUSTOMER, "left")
            .filter(can_improve)
        )
        if customers.isEmpty():
            break
        finished_dfs.append(top_k_df.join(customers, _CUSTOMER, "anti"))
        pending_dfs = [top_k_df.join(customers, _CUSTOMER, "semi")]
    return reduce(DataFrame.union, finished_dfs, top_k_df)


def _best(candidates_df: DataFrame, k: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy(_CUSTOMER).orderBy(desc("score"), "product_id")
    )
    return candidates_df.withColumn("place", position).filter(col("place") <= k)
