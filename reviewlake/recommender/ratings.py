"""Input preparation for the recommender: valid ratings, the train/test split, dense ids and product titles."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, when

from reviewlake.functions.hashing import in_hash_sample
from reviewlake.functions.ratings import parse_int_rating
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.numbering import assign_dense_ids
from reviewlake.operators.sampling import select_split
from reviewlake.session import run_concurrently
from reviewlake.workspace import checkpoint

DEFAULT_CATEGORY = "PC"
TRAIN_FRACTION = 0.7
RATING_SCALE = (1, 5)
ENTITY_TYPES = ("customer", "product")


def select_ratings(
    reviews: DataFrame, category: str | None = DEFAULT_CATEGORY, raw: bool = False
) -> DataFrame:
    """Return reviews rated 1 to 5 that have a customer id, product id and title, in ``category`` (all if ``None``).

    ``side`` is derived from a hash of ``review_id``, so duplicates of a review are in the same split. With ``raw``,
    any integer rating is accepted, including the -1 sentinel for unparseable text.
    """
    category_filter = (
        isnotnull("product_category")
        if category is None
        else col("product_category") == category
    )
    split = when(in_hash_sample(col("review_id"), TRAIN_FRACTION), "train").otherwise(
        "test"
    )
    required_cols = ["customer_id", "product_id", "product_title"]
    return (
        reviews.filter(category_filter)
        .dropna(subset=required_cols)
        .withColumns({"int_star_rating": parse_int_rating(), "side": split})
        .filter(
            isnotnull("int_star_rating")
            if raw
            else col("int_star_rating").between(*RATING_SCALE)
        )
        .select(
            "product_category",
            "review_id",
            "review_date",
            *required_cols,
            "int_star_rating",
            "side",
        )
    )


def id_table(rows: DataFrame, kind: str, *figures: Column) -> DataFrame:
    """Return each distinct ``<kind>_id`` with its dense id ``int_<kind>_id`` and any aggregates in ``figures``."""
    key = f"{kind}_id"
    non_null_df = rows.filter(isnotnull(key))
    keys_df = (
        non_null_df.groupBy(key).agg(*figures)
        if figures
        else non_null_df.select(key).distinct()
    )
    return assign_dense_ids(keys_df, [key], f"int_{key}").select(
        key, f"int_{key}", *keys_df.columns[1:]
    )


def build_id_tables(ratings: DataFrame) -> list[DataFrame]:
    """Build the dense id tables for the customers and products in ``ratings``."""
    return run_concurrently(
        ratings.sparkSession,
        [partial(id_table, ratings, kind) for kind in ENTITY_TYPES],
    )


def with_dense_ids(
    rows: DataFrame, customer_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Add the columns of both id tables."""
    joined_df = lookup_join(
        lookup_join(rows, customer_ids, "customer_id"), product_ids, "product_id"
    )
    return joined_df.select(
        *rows.columns, *customer_ids.columns[1:], *product_ids.columns[1:]
    )


def with_cold_start_flags(ratings: DataFrame) -> DataFrame:
    """Add ``cold_customer`` and ``cold_product``, true when the id is missing from the category's train split."""
    flagged_df = ratings
    for kind in ENTITY_TYPES:
        join_keys = ["product_category", f"{kind}_id"]
        train_ids_df = (
            select_split(ratings, "train")
            .select(*join_keys, lit(False).alias(f"cold_{kind}"))
            .distinct()
        )
        flagged_df = lookup_join(
            flagged_df, checkpoint(train_ids_df), join_keys
        ).fillna(True, f"cold_{kind}")
    return flagged_df.select(*ratings.columns, "cold_customer", "cold_product")


def get_product_titles(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of product id and title."""
    return checkpoint(reviews.select("product_id", "product_title").dropna().distinct())


def build_product_lookup(reviews: DataFrame) -> DataFrame:
    """Return one row per product and title, with the product's dense id and title count."""
    titles_df = get_product_titles(reviews)
    return lookup_join(
        titles_df,
        id_table(titles_df, "product", count("*").alias("title_count")),
        "product_id",
    )
