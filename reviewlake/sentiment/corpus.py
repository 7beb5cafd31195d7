"""Filter, label and split reviews to build the sentiment model's corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from reviewlake.functions.hashing import in_hash_sample
from reviewlake.functions.ratings import sentiment_label
from reviewlake.functions.stats import share_of_group, total
from reviewlake.functions.text import has_word_count_between, word_count
from reviewlake.operators.sampling import stratified_holdout
from reviewlake.periods import Period

TRAINING_YEARS = Period.of("2010-01-01", "2015-12-31")
RATINGS = ("1", "2", "3", "4", "5")
MIN_WORDS, MAX_WORDS = 3, 2000
TEST_FRACTION = 0.2


def select_corpus(reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid rating and body length, adding ``label``, ``word_count`` and ``side``.

    ``side`` is derived from a hash of ``review_id``, so duplicates of a review are in the same split and the
    assignment stays stable as the lake grows.
    """
    derived_cols = {
        "label": sentiment_label(),
        "word_count": word_count(col("review_body")),
        "side": _assign_split(),
    }
    return reviews.filter(_is_usable()).withColumns(derived_cols)


def annotate_eligibility(reviews: DataFrame) -> DataFrame:
    """Add a column for each successive filter stage (``complete``, ``label``, ``side``) without dropping rows.

    ``label`` and ``side`` are null once a review fails a stage. The body of an ineligible review is also set to null,
    because the review should be counted but not preprocessed.
    """
    return (
        reviews.withColumn(
            "complete", isnotnull("star_rating") & isnotnull("review_body")
        )
        .withColumns(
            {
                "label": when(col("complete"), sentiment_label()),
                "side": when(_is_usable(), _assign_split()),
            }
        )
        .withColumn("review_body", when(isnotnull("side"), col("review_body")))
    )


def count_unusable_ratings(reviews: DataFrame) -> int:
    """Count the reviews that have a body and a non-null rating that does not map to a label."""
    return reviews.filter(
        ~col("star_rating").isin(*RATINGS) & isnotnull("review_body")
    ).count()


def assign_stratified_split(reviews: DataFrame) -> DataFrame:
    """Replace each non-null hash-based ``side`` with a random row-level split, stratified by rating."""
    strata_df = reviews.withColumn(
        "_stratum", when(isnotnull("side"), col("star_rating"))
    ).drop("side")
    split_df = stratified_holdout(
        strata_df, "_stratum", dict.fromkeys(RATINGS, TEST_FRACTION), "review_id"
    )
    return split_df.withColumn("side", when(isnotnull("_stratum"), col("side"))).select(
        reviews.columns
    )


def class_balance(corpus: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Count reviews per split and rating, with their ``share`` of the split. Each row counts ``row_weight`` times."""
    counts_df = corpus.groupBy("side", "star_rating").agg(
        F.sum(lit(row_weight)).alias("review_count")
    )
    return counts_df.withColumn("share", share_of_group("review_count", "side"))


def compute_funnel(
    annotated_df: DataFrame, has_terms: Column, row_weight: Column | int = 1
) -> DataFrame:
    """Count the reviews remaining after each ``stage`` in a single pass. Each row counts ``row_weight`` times."""
    is_test = col("side") == "test"
    is_train = col("side") == "train"
    stages = {
        "in_range": lit(True),
        "complete": col("complete"),
        "labelled": isnotnull("label"),
        "in_band": isnotnull("side"),
        "test": is_test,
        "train": is_train,
        "test_with_terms": is_test & has_terms,
        "train_with_terms": is_train & has_terms,
    }
    counts_df = annotated_df.agg(
        *(
            total(when(condition, row_weight)).alias(stage)
            for stage, condition in stages.items()
        )
    )
    return counts_df.unpivot([], list(stages), "stage", "row_count")


def _is_usable() -> Column:
    return col("star_rating").isin(*RATINGS) & has_word_count_between(
        col("review_body"), MIN_WORDS, MAX_WORDS
    )


def _assign_split() -> Column:
    return when(in_hash_sample(col("review_id"), TEST_FRACTION), "test").otherwise(
        "train"
    )
