"""Queries that train, apply and evaluate the sentiment model."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, transform, year

from reviewlake.functions.vectors import get_vector_dimension
from reviewlake.plans import defaults
from reviewlake.plans import sentiment as jobs
from reviewlake.queries import inputs
from reviewlake.sentiment import corpus, evaluation
from reviewlake.sentiment.model import EmptyTrainingSetError, SentimentModel
from reviewlake.sources.tables import read_table, table_file
from reviewlake.text.preparation import TextPreprocessor
from reviewlake.workspace import create_scratch_folder

log = logging.getLogger(__name__)

_SCORES = (
    "side string, row_count bigint, f1 double, majority_f1 double, log_loss double"
)


def sentiment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and label the training corpus, logging a warning if any reviews have an invalid rating."""
    reviews = inputs.reviews(spark, data_dir, corpus.TRAINING_YEARS)
    rejected_count = corpus.count_unusable_ratings(reviews)
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%d reviews were rejected for their rating",
        rejected_count,
    )
    return corpus.select_corpus(reviews).select(
        "review_id", "star_rating", "review_body", "label", "word_count"
    )


def sentiment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out about 20% of each rating for testing, with no review in both splits."""
    return inputs.load_labelled_corpus(spark, data_dir).select(
        "review_id", "updated_ts", "star_rating", "label", "side"
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20% of each rating's rows for testing with a fixed seed, and exclude their duplicates from training."""
    return corpus.assign_stratified_split(
        inputs.load_labelled_corpus(spark, data_dir).select(
            "review_id", "star_rating", "side"
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating distributions of the train and test splits."""
    return corpus.class_balance(inputs.load_labelled_corpus(spark, data_dir))


def sentiment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each preprocessing stage."""
    annotated = corpus.annotate_eligibility(
        inputs.reviews(spark, data_dir, corpus.TRAINING_YEARS)
    )
    return corpus.compute_funnel(
        inputs.load_term_extractor(spark, data_dir).with_term_count(annotated),
        col("term_count") > 0,
    )


def sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model; return its F1 and log loss on train and test."""
    job = partial(
        jobs.train,
        spark,
        data_dir,
        create_scratch_folder(spark, "sentiment"),
        table_file("reviews"),
    )
    return _empty_if_untrainable(spark, job, _SCORES)


def sentiment_train_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model on a random split stratified by rating, then score every review in the corpus."""
    reviews = inputs.reviews(spark, data_dir, corpus.TRAINING_YEARS)
    preprocessor = TextPreprocessor.load(spark, data_dir)
    columns = "review_id", "updated_ts", "star_rating", "label", "side"
    try:
        scored = jobs.train_sentiment_model(
            reviews,
            preprocessor,
            create_scratch_folder(spark, "sentiment"),
            stratified=True,
        ).reviews
        prediction_exprs = (
            "prediction",
            "exp(log_probabilities[label]) AS label_probability",
        )
    except EmptyTrainingSetError as error:
        log.warning(error)
        scored = corpus.assign_stratified_split(corpus.annotate_eligibility(reviews))
        prediction_exprs = (
            "int(null) AS prediction",
            "double(null) AS label_probability",
        )
    return scored.dropna(subset="side").selectExpr(*columns, *prediction_exprs)


def sentiment_fit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression and save its coefficients with the schema that the scoring job expects."""
    labelled = inputs.load_labelled_corpus(spark, data_dir)
    preprocessor = TextPreprocessor.load(spark, data_dir)
    job = partial(
        jobs.fit_weights,
        labelled,
        preprocessor,
        create_scratch_folder(spark, "sentiment"),
    )
    schema = (
        "class_label int, train_rows bigint, intercept double, weights array<double>"
    )
    return _empty_if_untrainable(spark, job, schema)


def sentiment_tfidf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on TF-IDF features instead of word vectors, then score every review."""
    labelled = inputs.load_labelled_corpus(spark, data_dir)
    extractor = inputs.load_term_extractor(spark, data_dir)
    job = partial(
        jobs.train_on_tfidf,
        labelled,
        extractor,
        create_scratch_folder(spark, "sentiment"),
    )
    return _empty_if_untrainable(
        spark, job, "review_id string, side string, label int, prediction int"
    )


def word_vectors_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word vectors trained on the reviews with the pretrained vectors by held-out F1."""
    labelled = inputs.load_labelled_corpus(spark, data_dir)
    preprocessor = TextPreprocessor.load(spark, data_dir)
    job = partial(jobs.compare_word_vectors, labelled, preprocessor)
    return _empty_if_untrainable(spark, job, f"word_vectors string, {_SCORES}")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the provided dictionary, vectors and weights as artefacts, reload them, and score the unrated texts."""
    folder = create_scratch_folder(spark, "sentiment")
    _save(
        SentimentModel.load(spark, data_dir),
        TextPreprocessor.load(spark, data_dir),
        folder,
    )
    scored = jobs.score(
        spark, folder, texts=read_table(spark, data_dir, "unrated_texts")
    )
    return scored.select("text_id", "term_count", "prediction", "probability")


def sentiment_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then reload it and score the unrated texts.

    If the training set is empty, log a warning and fall back to a model with uniform class probabilities.
    """
    folder = create_scratch_folder(spark, "sentiment")
    try:
        jobs.train(spark, data_dir, folder, table_file("reviews"))
    except EmptyTrainingSetError as error:
        log.warning(error)
        preprocessor = TextPreprocessor.load(spark, data_dir)
        _save(
            SentimentModel.undecided(
                get_vector_dimension(preprocessor.vectors, "vector")
            ),
            preprocessor,
            folder,
        )
    scored = jobs.score(
        spark, folder, texts=read_table(spark, data_dir, "unrated_texts")
    )
    probabilities = transform(
        "log_probabilities", lambda log_prob: exp(log_prob)
    ).alias("probabilities")
    return scored.select("text_id", "term_count", "prediction", probabilities)


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix for the negative, neutral and positive classes."""
    return evaluation.compute_confusion_matrix(
        _score_with_saved_model(inputs.load_labelled_corpus(spark, data_dir), data_dir)
    )


def sentiment_f1_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy and weighted F1 by review year, to help decide when to retrain."""
    scored = _score_with_saved_model(
        inputs.load_labelled_corpus(spark, data_dir), data_dir
    ).withColumn("year", year("review_date"))
    return evaluation.compute_classification_metrics(
        evaluation.aggregate_predictions(scored, "year"), "year"
    )


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean review with the saved model and summarise sentiment and star ratings per product."""
    return evaluation.summarise_product_sentiment(
        _score_with_saved_model(inputs.load_clean_history(spark, data_dir), data_dir)
    )


def _empty_if_untrainable(
    spark: SparkSession, job: Callable[[], DataFrame], columns: str
) -> DataFrame:
    """Run ``job``, returning an empty DataFrame with the schema ``columns`` if the training set is empty.

    The job itself must fail because downstream jobs depend on its model, but a report can simply be empty.
    """
    try:
        return job()
    except EmptyTrainingSetError as error:
        log.warning(error)
        return spark.createDataFrame([], columns)


def _save(model: SentimentModel, preparation: TextPreprocessor, folder: str) -> None:
    preparation.save(f"{folder}/{defaults.TEXT_PREPARATION_DIR}")
    model.save(preparation.vectors.sparkSession, f"{folder}/{defaults.MODEL_DIR}")


def _score_with_saved_model(reviews: DataFrame, data_dir: str) -> DataFrame:
    spark = reviews.sparkSession
    return SentimentModel.load(spark, data_dir).score(
        reviews, TextPreprocessor.load(spark, data_dir)
    )
