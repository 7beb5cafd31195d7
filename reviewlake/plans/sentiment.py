"""Train the sentiment model from the lake and score texts with a saved model."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from reviewlake.operators.sampling import select_split
from reviewlake.periods import DateLike, Period
from reviewlake.plans import defaults
from reviewlake.plans.reporting import log_rows
from reviewlake.sentiment import corpus
from reviewlake.sentiment.evaluation import aggregate_predictions, build_training_report
from reviewlake.sentiment.model import SentimentModel
from reviewlake.sentiment.tfidf_model import fit_tfidf_model, with_tfidf_features
from reviewlake.session import run_concurrently
from reviewlake.sources.lake import LakeTable
from reviewlake.sources.tables import read_table, write_table
from reviewlake.text.embeddings import learn_word_vectors
from reviewlake.text.preparation import TextPreprocessor
from reviewlake.text.terms import TermExtractor
from reviewlake.text.vocabulary import count_terms_from_bags, fit_vocabulary
from reviewlake.workspace import checkpoint, stage


class TrainingResult(NamedTuple):
    """A training run's evaluation ``scores`` per split, and all input ``reviews`` with their predictions."""

    scores: DataFrame
    reviews: DataFrame


def train(
    spark: SparkSession,
    lake: str = defaults.LAKE_DIR,
    output: str = defaults.SENTIMENT_DIR,
    table: str = defaults.TABLE_NAME,
    start: DateLike = corpus.TRAINING_YEARS.start,
    end: DateLike = corpus.TRAINING_YEARS.end,
    *,
    lexicon: str | None = None,
    stratified: bool = False,
) -> DataFrame:
    """Train the sentiment model on the reviews from ``start`` to ``end`` and return its train and test metrics.

    Artefacts and reports are written to ``output``. ``lexicon`` is the directory with the lemma dictionary and word
    vectors, and defaults to ``lake``. With ``stratified``, test rows are sampled randomly per rating instead of by key.
    """
    reviews = LakeTable(spark, f"{lake}/{table}").read(Period.of(start, end))
    return train_sentiment_model(
        reviews, TextPreprocessor.load(spark, lexicon or lake), output, stratified
    ).scores


def train_sentiment_model(
    reviews: DataFrame,
    preparation: TextPreprocessor,
    output: str,
    stratified: bool = False,
) -> TrainingResult:
    """Fit, save and evaluate the model. Bodies are read once; later steps use the staged bags of words and vectors.

    Only after the fit succeeds does this overwrite the text preprocessor, the model with its training vocabulary and
    IDF, and the ``scores``, ``funnel`` and ``class_balance`` reports under ``output``.
    """
    spark = reviews.sparkSession
    annotated_df = corpus.annotate_eligibility(
        reviews.select("review_id", "updated_ts", "star_rating", "review_body")
    )
    if stratified:
        annotated_df = corpus.assign_stratified_split(annotated_df)
    features_df = stage(
        preparation.with_bag_and_mean_vector(annotated_df).drop(
            "review_body", "known_count"
        )
    )
    train_df = select_split(features_df, "train").filter(col("term_count") > 0)
    fit_tasks = [
        lambda: SentimentModel.fit(train_df),
        lambda: fit_vocabulary(count_terms_from_bags(train_df)),
    ]
    model, vocabulary = run_concurrently(spark, fit_tasks)

    scored = model.score_prepared(features_df.drop("bag"))
    save_tasks = [
        partial(preparation.save, f"{output}/{defaults.TEXT_PREPARATION_DIR}"),
        partial(model.save, spark, f"{output}/{defaults.MODEL_DIR}"),
        partial(
            write_table, vocabulary, f"{output}/{defaults.MODEL_DIR}", "vocabulary"
        ),
    ]
    scores, *_ = run_concurrently(
        spark, [partial(_evaluate, scored, output), *save_tasks]
    )
    return TrainingResult(scores, scored)


def score(
    spark: SparkSession,
    folder: str = defaults.SENTIMENT_DIR,
    model: str = defaults.MODEL_DIR,
    preparation: str = defaults.TEXT_PREPARATION_DIR,
    *,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Score ``texts``, any DataFrame with a ``review_body``, using the named artefacts in ``folder`` without refitting.

    ``texts`` defaults to the ``unrated_texts`` table in ``folder``.
    """
    if texts is None:
        texts = read_table(spark, folder, "unrated_texts")
    loaded_model = SentimentModel.load(spark, f"{folder}/{model}")
    return loaded_model.score(
        texts, TextPreprocessor.load(spark, f"{folder}/{preparation}")
    )


def fit_weights(
    labelled: DataFrame, preparation: TextPreprocessor, folder: str
) -> DataFrame:
    """Fit only the coefficients on the train split, save them, and return them with the row count per label."""
    features_df = _build_train_features(labelled, preparation)
    coefficients = SentimentModel.fit(features_df).save(labelled.sparkSession, folder)
    class_counts = features_df.groupBy(col("label").alias("class_label")).agg(
        count("*").alias("train_rows")
    )
    return class_counts.join(coefficients, "class_label")


def compare_word_vectors(labelled: DataFrame, given: TextPreprocessor) -> DataFrame:
    """Return metrics for two models: one using the ``given`` word vectors, one using vectors fit on the train split."""

    def train_and_evaluate(name: str, preparation: TextPreprocessor) -> DataFrame:
        scored = SentimentModel.fit(_build_train_features(labelled, preparation)).score(
            labelled, preparation
        )
        return build_training_report(
            checkpoint(aggregate_predictions(scored, "side"))
        ).select(lit(name).alias("word_vectors"), "*")

    def fit_preprocessor() -> TextPreprocessor:
        vectors = learn_word_vectors(select_split(labelled, "train"), given.extractor)
        return TextPreprocessor(given.extractor, checkpoint(vectors))

    trials = [
        lambda: train_and_evaluate("given", given),
        lambda: train_and_evaluate("learnt", fit_preprocessor()),
    ]
    return DataFrame.union(*run_concurrently(labelled.sparkSession, trials))


def train_on_tfidf(
    labelled: DataFrame, extractor: TermExtractor, folder: str
) -> DataFrame:
    """Fit the TF-IDF model on the train split, save it with its vocabulary, and predict every row that has terms."""
    vocabulary = write_table(
        fit_vocabulary(extractor.count_terms(select_split(labelled, "train"))),
        folder,
        "vocabulary",
    )
    tfidf_df = with_tfidf_features(labelled, extractor, vocabulary).filter(
        col("term_count") > 0
    )
    features_df = checkpoint(tfidf_df.select("review_id", "side", "label", "features"))
    model = fit_tfidf_model(select_split(features_df, "train"))
    model.write().overwrite().save(f"{folder}/regression")
    return model.transform(features_df).select(
        "review_id", "side", "label", col("prediction").cast("int")
    )


def _evaluate(scored: DataFrame, output: str) -> DataFrame:
    """Write and log the funnel, class balance and scores, all computed in a single pass, and return the scores."""
    aggregated_df = checkpoint(
        aggregate_predictions(scored, "star_rating", "complete", "side")
    )
    train_test_df = aggregated_df.filter(col("side").isin("train", "test"))
    reports = {
        "funnel": corpus.compute_funnel(
            aggregated_df, isnotnull("prediction"), col("rows")
        ),
        "class_balance": corpus.class_balance(train_test_df, col("rows")),
        "scores": build_training_report(train_test_df),
    }

    def write_report(name: str) -> DataFrame:
        report_df = write_table(reports[name], output, name)
        log_rows(name, report_df)
        return report_df

    return run_concurrently(
        scored.sparkSession, [partial(write_report, name) for name in reports]
    )[-1]


def _build_train_features(
    labelled: DataFrame, preparation: TextPreprocessor
) -> DataFrame:
    """Return the label and mean word vector of each training row that has at least one term."""
    features_df = preparation.with_mean_vector(select_split(labelled, "train")).filter(
        col("term_count") > 0
    )
    return checkpoint(features_df.select("label", "avg_wordvec"))
