"""Evaluate predicted sentiment against star ratings. Rows without a prediction are excluded unless stated."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reviewlake.functions.ratings import (
    LABELS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    parse_numeric_rating,
)
from reviewlake.functions.stats import total
from reviewlake.operators.sampling import select_split


def aggregate_predictions(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``rows`` count and total log ``loss`` per group, label and prediction, including null predictions."""
    loss = -col("log_probabilities")[col("label")]
    return scored_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("rows"), F.sum(loss).alias("loss")
    )


def compute_classification_metrics(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Return ``review_count``, ``accuracy`` and weighted ``f1`` per group from aggregated predictions."""
    predicted_df = counts_df.dropna(subset="prediction")
    return predicted_df.groupBy(group_col).agg(
        F.sum("rows").alias("review_count"),
        (_rows(col("prediction") == col("label")) / F.sum("rows")).alias("accuracy"),
        _weighted_f1(col("prediction")).alias("f1"),
    )


def build_training_report(counts_df: DataFrame) -> DataFrame:
    """Return the row count, F1, log loss and baseline F1 per split from aggregated predictions.

    The baseline always predicts the majority class of the train split.
    """
    predicted_df = counts_df.dropna(subset="prediction")
    majority_class = (
        select_split(predicted_df, "train")
        .groupBy("label")
        .sum("rows")
        .orderBy(desc("sum(rows)"), "label")
        .first()
    )
    return predicted_df.groupBy("side").agg(
        F.sum("rows").alias("row_count"),
        _weighted_f1(col("prediction")).alias("f1"),
        _weighted_f1(lit(majority_class.label)).alias("majority_f1"),
        (F.sum("loss") / F.sum("rows")).alias("log_loss"),
    )


def compute_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return all nine confusion matrix cells, each with its count and its share of the label and of the prediction."""

    def build_cell(label: int, prediction: int) -> Column:
        is_actual = col("label") == label
        is_predicted = col("prediction") == prediction
        count = count_if(is_actual & is_predicted)
        return struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            count.alias("review_count"),
            try_divide(count, count_if(is_actual)).alias("label_share"),
            try_divide(count, count_if(is_predicted)).alias("prediction_share"),
        )

    cells = array(*(build_cell(*pair) for pair in product(LABELS, LABELS)))
    return (
        scored_df.filter(isnotnull("prediction"))
        .agg(cells.alias("cells"))
        .select(inline("cells"))
    )


def summarise_product_sentiment(scored_df: DataFrame) -> DataFrame:
    """Return each product's review counts by predicted sentiment, mean rating and count of sentiment/rating conflicts."""
    prediction = col("prediction")
    is_conflict = ((prediction == NEGATIVE) & (col("stars") >= 4)) | (
        (prediction == POSITIVE) & (col("stars") <= 2)
    )
    return (
        scored_df.withColumn("stars", parse_numeric_rating())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            count_if(prediction == NEGATIVE).alias("negative_count"),
            count_if(prediction == NEUTRAL).alias("neutral_count"),
            count_if(prediction == POSITIVE).alias("positive_count"),
            count_if(prediction.isNull()).alias("unscored_count"),
            avg("stars").alias("avg_stars"),
            count_if(is_conflict).alias("conflict_count"),
        )
    )


def _weighted_f1(prediction: Column) -> Column:
    """Return an aggregate expression for support-weighted F1 over aggregated predictions."""

    def compute_f1_times_support(label: int) -> Column:
        is_actual = col("label") == label
        is_predicted = prediction == label
        return zeroifnull(
            try_divide(
                2 * _rows(is_actual & is_predicted),
                _rows(is_actual) + _rows(is_predicted),
            )
        ) * _rows(is_actual)

    return sum(map(compute_f1_times_support, LABELS)) / F.sum("rows")


def _rows(condition: Column) -> Column:
    return total(when(condition, col("rows")))
