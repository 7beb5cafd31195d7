"""Item-to-item recommendations from reviewer co-occurrence, which need no trained model or known customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from reviewlake.operators.joins import lookup_join
from reviewlake.recommender.ranking import LIST_LENGTH
from reviewlake.workspace import checkpoint, stage

# Approximate products per side of a tile when pairing a customer's products, and approximate pairs per task.
TILE_PRODUCTS = 256
PAIRS_PER_TASK = 2_000_000


def also_reviewed(reviews: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each product's top ``k`` neighbours by Jaccard ``similarity`` of reviewers, with at least two in common.

    Of any two shared customers, the less active one cannot be the top (most active) reviewer of either product. Each
    product's top reviewer is therefore excluded from pair generation and only looked up for the candidate pairs. A
    customer who reviews every product then generates no pairs, and the counts remain exact.
    """
    interactions_df = checkpoint(
        reviews.select("customer_id", "product_id").dropna().distinct()
    )
    activity_df = lookup_join(
        interactions_df,
        checkpoint(interactions_df.groupBy("customer_id").count()),
        "customer_id",
    )
    top_reviewer = F.max(struct("count", "customer_id"))
    aggregates = (
        count("*").alias("reviewers"),
        top_reviewer["count"].alias("top_count"),
        top_reviewer["customer_id"].alias("top_customer"),
    )
    product_stats_df = checkpoint(
        activity_df.groupBy("product_id").agg(*aggregates).filter("reviewers > 1")
    )
    non_top_df = lookup_join(
        interactions_df, product_stats_df, "product_id", "inner"
    ).filter("customer_id != top_customer")

    pairs_df = stage(
        _count_pairs(checkpoint(non_top_df.select(interactions_df.columns)))
    )
    for side in "ab":
        pairs_df = lookup_join(
            pairs_df,
            product_stats_df.toDF(
                side, *(f"{side}_{name}" for name in product_stats_df.columns[1:])
            ),
            side,
        )
    # Only the less active of the two top reviewers can have reviewed both products.
    a_is_less_active = expr(
        "array(a_top_count, a_top_customer) < array(b_top_count, b_top_customer)"
    )
    lookup_keys = {
        "customer_id": when(a_is_less_active, col("a_top_customer")).otherwise(
            col("b_top_customer")
        ),
        "product_id": when(a_is_less_active, col("b")).otherwise(col("a")),
    }
    flagged_df = lookup_join(
        pairs_df.withColumns(lookup_keys),
        interactions_df.withColumn("top_too", lit(1)),
        interactions_df.columns,
    )
    similar_df = flagged_df.withColumn(
        "shared", expr("shared + coalesce(top_too, 0)")
    ).filter("shared >= 2")

    symmetric_df = similar_df.select(
        stack(lit(2), "a", "b", "b", "a").alias("product_id", "other_product_id"),
        col("shared").alias("shared_customers"),
        expr("shared / (a_reviewers + b_reviewers - shared)").alias("similarity"),
    )
    position = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("similarity"), "other_product_id")
    )
    return symmetric_df.select(
        "product_id", position.alias("place"), *symmetric_df.columns[1:]
    ).filter(col("place") <= k)


def _count_pairs(interactions_df: DataFrame) -> DataFrame:
    """Count the customers ``shared`` by each product pair ``a`` < ``b``.

    A very active customer's pairs are split into tiles and spread across tasks to avoid skew.
    """
    counts_df = checkpoint(
        interactions_df.groupBy("customer_id").count().filter("count > 1")
    )
    num_partitions = (
        1
        + int(counts_df.agg(F.sum(F.pow("count", 2))).collect()[0][0] or 0)
        // PAIRS_PER_TASK
    )
    buckets_df = (
        lookup_join(interactions_df, counts_df, "customer_id", "inner")
        .withColumn("strips", ceil(col("count") / TILE_PRODUCTS))
        .groupBy(
            "customer_id",
            "strips",
            pmod(xxhash64("product_id"), "strips").alias("strip"),
        )
        .agg(collect_list("product_id").alias("products"))
        .select(
            "customer_id",
            "strip",
            explode(sequence(lit(0), col("strips") - 1)),
            "products",
        )
    )
    tile_keys = ["customer_id", "row", "column"]
    left_df = buckets_df.toDF(*tile_keys, "left")
    right_df = buckets_df.toDF("customer_id", "column", "row", "right")
    tiles_df = left_df.repartition(num_partitions, *tile_keys).join(
        right_df.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )
    pairs_df = tiles_df.select(explode("left").alias("a"), "right").select(
        "a", explode("right").alias("b")
    )
    return pairs_df.filter("a < b").groupBy("a", "b").agg(count("*").alias("shared"))
