"""Test trained sentiment models against a NumPy logistic regression fitted to the same rows, and on held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from reviewlake.plans import sentiment as jobs
from reviewlake.queries import inputs, sentiment, sentiment_sql, text_sql
from reviewlake.queries.inputs_sql import CORPUS
from reviewlake.sentiment.model import EmptyTrainingSetError, SentimentModel
from reviewlake.sentiment.tfidf_model import with_tfidf_features
from reviewlake.text.preparation import TextPreprocessor
from tests import brute_force, odd_shop
from tests.builders import (
    make_df,
    make_timestamp,
    make_review,
    read_table_rows,
    write_data_folder,
)
from tests.compare import assert_same_rows, run_sql, values


class ReferenceSentimentModel:
    """Reference features, labels and optimal logistic regression for a data folder, computed without Spark."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._lemmas = {
            row["form"]: row["lemma"]
            for row in read_table_rows(data_dir, "lemma_forms")
        }
        self._vectors = {
            row["token"]: np.array(row["vector"])
            for row in read_table_rows(data_dir, "word_vectors")
        }
        corpus = run_sql(
            f"SELECT side, label, review_body FROM {CORPUS}", data_dir
        ).to_pylist()
        self.sides = {}
        for split in ("train", "test"):
            rows, features = self.with_features(
                [row for row in corpus if row["side"] == split]
            )
            self.sides[split] = features, np.array([row["label"] for row in rows])
        self._intercepts, self._weights = brute_force.fit_logistic_regression(
            *self.sides["train"]
        )

    def with_features(self, rows: list[dict]) -> tuple[list[dict], np.ndarray]:
        """Return the rows that have at least one term, along with their mean word vectors."""
        tokenised = [
            (row, terms)
            for row in rows
            if (terms := brute_force.extract_terms(row["review_body"], self._lemmas))
        ]
        features = [
            brute_force.mean_vector(terms, self._vectors) for _, terms in tokenised
        ]
        return [row for row, _ in tokenised], np.array(features)

    def best_scores(self, features: np.ndarray) -> np.ndarray:
        return features @ self._weights.T + self._intercepts

    def lowest_loss(self) -> float:
        features, labels = self.sides["train"]
        return brute_force.log_loss(self.best_scores(features), labels)


@pytest.fixture(scope="module")
def medium(medium_dir) -> ReferenceSentimentModel:
    return ReferenceSentimentModel(medium_dir)


def test_training_converges_to_reference_model(spark, medium):
    report = {
        row.side: row
        for row in sentiment.sentiment_train(spark, medium.data_dir).collect()
    }
    majority_label = np.bincount(medium.sides["train"][1]).argmax()
    assert report["train"].log_loss == pytest.approx(medium.lowest_loss(), abs=0.002)
    for split, (features, labels) in medium.sides.items():
        reference_f1 = brute_force.weighted_f1(
            labels, medium.best_scores(features).argmax(axis=1)
        )
        assert report[split].row_count == len(labels)
        assert report[split].f1 == pytest.approx(reference_f1, abs=0.01)
        assert report[split].majority_f1 == pytest.approx(
            brute_force.weighted_f1(labels, [majority_label] * len(labels))
        )


def test_loaded_model_predictions_match_reference_model(spark, medium):
    scored = {
        row.text_id: row
        for row in sentiment.sentiment_train_and_score(spark, medium.data_dir).collect()
    }
    texts, features = medium.with_features(
        read_table_rows(medium.data_dir, "unrated_texts")
    )
    with_terms = [scored.pop(text["text_id"]) for text in texts]
    probabilities = np.array([row.probabilities for row in with_terms])
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert [row.prediction for row in with_terms] == probabilities.argmax(
        axis=1
    ).tolist()
    assert (
        np.mean(
            probabilities.argmax(axis=1) == medium.best_scores(features).argmax(axis=1)
        )
        > 0.98
    )
    assert {row[1:] for row in scored.values()} == {(0, None, None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_exported_weights_apply_to_unscaled_features(spark, request, folder):
    reference = ReferenceSentimentModel(request.getfixturevalue(folder))
    exported = sorted(
        sentiment.sentiment_fit_weights(spark, reference.data_dir).collect()
    )
    _, class_counts, intercepts, weights = map(np.array, zip(*exported))
    features, labels = reference.sides["train"]
    assert class_counts.tolist() == np.bincount(labels).tolist()
    assert (
        brute_force.log_loss(features @ weights.T + intercepts, labels)
        < reference.lowest_loss() + 0.02
    )


def test_training_overwrites_previous_artefacts_and_reports(spark, odd_dir, tmp_path):
    jobs.train(spark, odd_dir, str(tmp_path), "reviews.parquet", start="2015-01-01")
    jobs.train(spark, odd_dir, str(tmp_path), "reviews.parquet")
    expected_sql = {
        "funnel": sentiment_sql.SENTIMENT_FUNNEL_SQL,
        "class_balance": sentiment_sql.CLASS_BALANCE_SQL,
        "model/vocabulary": text_sql.TERM_VOCABULARY_SQL,
        "text-preparation/lemma_forms": "FROM lemma_forms",
        "text-preparation/word_vectors": "FROM word_vectors",
    }
    for name, sql in expected_sql.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"), run_sql(sql, odd_dir)
        )


@pytest.mark.parametrize(
    "examples", [{"3": "okay"}, {"1": "awful"}, {"1": "awful", "5": "great"}]
)
def test_training_handles_missing_classes(spark, tmp_path, examples):
    reviews = [
        make_review(f"R{i}", star_rating=rating, review_body=f"the lamp is {word}")
        for i, (rating, word) in enumerate([*examples.items()] * 10)
    ]
    texts = [
        {"text_id": int(rating), "review_body": f"the lamp is {word}"}
        for rating, word in examples.items()
    ]
    data_dir = write_data_folder(
        tmp_path, **odd_shop.FIXED_TABLES, reviews=reviews, unrated_texts=texts
    )

    for row in sentiment.sentiment_train_and_score(spark, data_dir).collect():
        assert row.probabilities == pytest.approx(np.eye(3)[row.text_id // 2], abs=0.01)
    assert all(
        row.prediction == row.label
        for row in sentiment.sentiment_tfidf_predictions(spark, data_dir).collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        sentiment.sentiment_train,
        sentiment.sentiment_train_stratified,
        sentiment.sentiment_fit_weights,
        sentiment.sentiment_tfidf_predictions,
        sentiment.word_vectors_comparison,
    ],
)
def test_empty_input_returns_empty_report_with_same_schema(
    spark, empty_dir, odd_dir, query
):
    assert_same_rows(query(spark, empty_dir), query(spark, odd_dir).limit(0))


def test_empty_training_set_still_returns_a_row_per_text_and_review(spark, tmp_path):
    texts = [{"text_id": 1, "review_body": "great lamp"}, {"text_id": 2}]
    reviews = [
        make_review("OLD", "2009-01-01"),
        make_review("DIGITS", review_body="1 2 3"),
    ]
    data_dir = write_data_folder(
        tmp_path, **odd_shop.FIXED_TABLES, reviews=reviews, unrated_texts=texts
    )
    scored = sorted(sentiment.sentiment_train_and_score(spark, data_dir).collect())
    assert scored == [(1, 2, 0, pytest.approx([1 / 3] * 3)), (2, 0, None, None)]
    predicted = sentiment.sentiment_train_stratified(spark, data_dir)
    assert values(predicted, "review_id", "prediction", "label_probability") == [
        ("DIGITS", None, None)
    ]


def test_training_reads_each_review_body_once(spark, odd_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    reviews = inputs.reviews(spark, odd_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = reviews.mapInArrow(count_rows, reviews.schema)
    jobs.train_sentiment_model(
        instrumented_df, TextPreprocessor.load(spark, odd_dir), str(tmp_path)
    ).scores.collect()
    assert rows_read.value == len(odd_shop.REVIEWS)


def test_stratified_training_fits_train_split_and_predicts_all_splits(
    spark, medium, tmp_path
):
    source_rows = read_table_rows(medium.data_dir, "reviews")
    reviews = [
        {**row, "updated_ts": make_timestamp(i)} for i, row in enumerate(source_rows)
    ]
    lexicon = {
        name: read_table_rows(medium.data_dir, name)
        for name in ("lemma_forms", "word_vectors")
    }
    predicted = sentiment.sentiment_train_stratified(
        spark, write_data_folder(tmp_path, **lexicon, reviews=reviews)
    )
    bodies = {row["updated_ts"]: row["review_body"] for row in reviews}
    rows = [
        {**row, "review_body": bodies[row["updated_ts"]]}
        for row in predicted.toArrow().to_pylist()
    ]

    ids = {
        split: {row["review_id"] for row in rows if row["side"] == split}
        for split in ("train", "test", "excluded")
    }
    assert len(rows) == len(run_sql(f"FROM {CORPUS}", medium.data_dir))
    assert (
        ids["train"].isdisjoint(ids["test"]) and set() < ids["excluded"] <= ids["test"]
    )
    assert [
        row for row in rows if row["prediction"] is not None
    ] == medium.with_features(rows)[0]

    train, features = medium.with_features(
        [row for row in rows if row["side"] == "train"]
    )
    labels = np.array([row["label"] for row in train])
    intercepts, weights = brute_force.fit_logistic_regression(features, labels)
    reference_loss = brute_force.log_loss(features @ weights.T + intercepts, labels)
    assert -np.log([row["label_probability"] for row in train]).mean() == pytest.approx(
        reference_loss, abs=0.002
    )


def test_training_job_raises_on_empty_input_and_writes_nothing(
    spark, empty_dir, tmp_path
):
    with pytest.raises(EmptyTrainingSetError):
        jobs.train(spark, empty_dir, str(tmp_path), "reviews.parquet")
    assert not list(tmp_path.iterdir())


def test_ties_resolve_to_lowest_label_and_large_logits_do_not_overflow(spark, odd_dir):
    model = SentimentModel([0, 1, 2], [-1e6, 1e6, 1e6], np.zeros((3, 100)))
    scored = model.score(
        make_df(spark, [make_review()]), TextPreprocessor.load(spark, odd_dir)
    )
    assert values(scored, "prediction", "probability") == [(1, 0.5)]


def test_tfidf_model_beats_majority_baseline_on_held_out_reviews(spark, medium):
    rows = sentiment.sentiment_tfidf_predictions(spark, medium.data_dir).collect()
    majority_label = np.bincount(medium.sides["train"][1]).argmax()
    for split, (_, expected) in medium.sides.items():
        labels, predictions = zip(
            *((row.label, row.prediction) for row in rows if row.side == split)
        )
        majority_f1 = brute_force.weighted_f1(labels, [majority_label] * len(labels))
        assert Counter(labels) == Counter(expected)
        assert brute_force.weighted_f1(labels, predictions) > majority_f1 + 0.05


def test_saved_tfidf_model_is_independent_of_test_labels(spark, odd_dir, tmp_path):
    labelled = inputs.load_labelled_corpus(spark, odd_dir)
    extractor = inputs.load_term_extractor(spark, odd_dir)
    relabelled = labelled.withColumn(
        "label", when(col("side") == "test", 0).otherwise(col("label"))
    )
    jobs.train_on_tfidf(labelled, extractor, str(tmp_path))
    expected = jobs.train_on_tfidf(relabelled, extractor, str(tmp_path / "other"))

    features = with_tfidf_features(
        labelled, extractor, spark.read.parquet(f"{tmp_path}/vocabulary.parquet")
    )
    predicted = LogisticRegressionModel.load(f"{tmp_path}/regression").transform(
        features.filter("term_count > 0")
    )
    assert values(predicted, "review_id", "prediction") == values(
        expected, "review_id", "prediction"
    )


def test_trained_word_vectors_beat_majority_baseline(spark, medium_dir):
    held_out = (
        sentiment.word_vectors_comparison(spark, medium_dir)
        .filter("side = 'test'")
        .collect()
    )
    assert sorted(row.word_vectors for row in held_out) == ["given", "learnt"]
    assert all(row.f1 > row.majority_f1 + 0.05 for row in held_out)
