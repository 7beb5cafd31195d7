"""Tests for training data sampling, the factorisation machine, and the quality and toxicity models on held-out texts.

All insults and group names here are invented words.
"""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from reviewlake.llm import queries, recipes, tables
from reviewlake.llm.factorisation import (
    SparseFeatures,
    TrainingConfig,
    FactorisationMachine,
)
from reviewlake.llm.quality import QualityModel
from reviewlake.llm.toxicity import ToxicityModel
from reviewlake.llm.training import SampleLimits, draw_balanced_sample
from tests.builders import make_df, read_table_rows
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text

LABEL_SCHEMA = "doc_id bigint, label int"
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:6] for _ in range(10)),
)


def fit_model(spark, model_class, examples: list[tuple], **kwargs):
    """Fit a model on (text, label) examples plus some duplicate, null and invalid documents and labels."""
    rows = [make_document(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    documents = corpus.documents(
        spark, [*rows, *rows[:1], make_document(None, "no id"), make_document(-1, None)]
    )
    labels = make_df(
        spark,
        [*labels, *labels[:1], (None, 1), (-1, None), (-1, 7), (-2, 1)],
        LABEL_SCHEMA,
    )
    return model_class.fit(corpus.with_conflicting_columns(documents), labels, **kwargs)


def scores(spark, model, texts: list) -> np.ndarray:
    df = corpus.with_conflicting_columns(corpus.make_numbered_documents(spark, texts))
    return np.array(
        [
            score
            for _, score in values(
                df.withColumn("score", model.score()), "doc_id", "score"
            )
        ]
    )


def accuracy(spark, model, examples: list[tuple]) -> float:
    texts, labels = zip(*examples, strict=True)
    return np.mean((scores(spark, model, texts) >= 0.5) == labels)


@pytest.fixture
def machine_and_rows() -> tuple[FactorisationMachine, SparseFeatures, np.ndarray]:
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.6)
    machine = FactorisationMachine(
        np.arange(6),
        rng.normal(size=1),
        rng.normal(size=6),
        rng.normal(size=(3, 6)) / 2,
    )
    return (
        machine,
        SparseFeatures(5, np.arange(6), *np.nonzero(dense), dense[dense != 0]),
        dense,
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_sum(machine_and_rows):
    machine, features, dense = machine_and_rows
    pair_weights = machine.factors.T @ machine.factors
    interactions = sum(
        pair_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(6), 2)
    )
    margins = machine.bias + dense @ machine.weights + interactions
    assert machine.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_log_loss_gradients_match_finite_differences(machine_and_rows):
    (machine, features, _), labels = machine_and_rows, np.array([0, 1, 1, 0, 1])

    def log_loss() -> float:
        return -np.log(np.abs(1 - labels - machine.probabilities(features))).mean()

    for parameters, gradient in zip(
        machine[1:], machine.gradients(features, labels), strict=True
    ):
        for index in np.ndindex(parameters.shape):
            loss_before = log_loss()
            parameters[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                np.reshape(gradient, parameters.shape)[index], abs=1e-4
            )


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    docs_df = corpus.make_numbered_documents(
        spark, ["x" * 5_000, *(f"text {doc_id:05d}" for doc_id in range(1, 1_000))]
    )
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1_000)],
        LABEL_SCHEMA,
    )
    row_limited = values(
        draw_balanced_sample(docs_df, labels_df, SampleLimits(100, 9_000)),
        "doc_id",
        "label",
    )
    repartitioned = docs_df.repartition(5), labels_df.repartition(3)
    byte_limited = values(
        draw_balanced_sample(*repartitioned, SampleLimits(100, 300)), "doc_id", "label"
    )
    assert len(row_limited) in (99, 100) and (0, 1) not in row_limited
    assert min(Counter(label for _, label in row_limited).values()) > 35
    assert len(byte_limited) == 30 and set(byte_limited) < set(row_limited)


def test_toxicity_learns_term_interactions_that_a_linear_model_cannot(spark):
    def make_example(seed: int) -> tuple[str, int]:
        rng = random.Random(seed)
        group, slur = rng.randrange(2), rng.randrange(2)
        return (
            f"{generate_text(seed, 3)} {['zorbs', 'quills'][group]} are {['glib', 'muck'][slur]}",
            int(group == slur),
        )

    train = list(map(make_example, range(600)))
    held_out = list(map(make_example, range(600, 800)))
    assert accuracy(spark, fit_model(spark, ToxicityModel, train), held_out) > 0.97
    assert (
        accuracy(
            spark,
            fit_model(spark, ToxicityModel, train, fitting=TrainingConfig(factors=0)),
            held_out,
        )
        < 0.8
    )


def test_toxicity_flags_insult_at_end_of_long_text_but_not_benign_edge_cases(
    spark, tmp_path
):
    examples = [
        (generate_text(n, 80) + " grubnik" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(200)
    ]
    fit_model(spark, ToxicityModel, examples).save(spark, str(tmp_path))
    model = ToxicityModel.load(spark, str(tmp_path))
    long_text = generate_text(999, 100_000)
    actual = scores(
        spark,
        model,
        [None, "", "😀", long_text, f"{long_text} «GRUBNIK»", "grubnik", "grubnik"],
    )
    assert (actual >= 0.5).tolist() == [False] * 4 + [True] * 3
    assert actual[0] == actual[1] and actual[5] == actual[6]
    assert len(scores(spark, model, [])) == 0


def test_toxicity_flags_unseen_insult_variants_but_tolerates_a_few_in_long_text(spark):
    def generate_variants(seed: int, count: int) -> str:
        return " ".join(
            f"grub{suffix:x}"
            for suffix in random.Random(seed).sample(range(16**4), count)
        )

    clean = [
        (f"{generate_text(n, 80)} {generate_variants(n, n % 40 == 0)}", 0)
        for n in range(160)
    ]
    toxic = [
        (f"{generate_text(n, 80)} {generate_variants(n, 2 + n % 4)}", 1)
        for n in range(160, 200)
    ]
    long_text = " ".join(f"{generate_text(n, 1)}{n}" for n in range(30_000))
    short_text = generate_text(999, 80)
    unseen_variants = "grubz gruby grubx"
    texts = [
        short_text,
        f"{short_text} {unseen_variants}",
        f"{long_text} {unseen_variants}",
        f"{long_text} {generate_variants(0, 60)}",
    ]
    actual = scores(spark, fit_model(spark, ToxicityModel, clean + toxic), texts)
    assert (actual >= 0.5).tolist() == [False, True, False, True]


def test_toxicity_generalises_from_few_examples_to_larger_corpus(
    spark, medium_dir, large_dir
):
    model = recipes.fit_toxicity_model(tables.documents(spark, medium_dir), medium_dir)
    unseen_df = tables.documents(spark, large_dir).join(
        tables.documents(spark, medium_dir), "text", "anti"
    )
    predictions_df = unseen_df.join(
        tables.labels(spark, large_dir), "doc_id"
    ).withColumn("flagged", model.score() >= 0.5)
    flag_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(avg(col("flagged").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.005


def test_quality_generalises_to_unseen_language(spark, tmp_path):
    def make_examples(language: str) -> list[tuple]:
        texts = [generate_text(seed, 20 + 3 * seed, language) for seed in range(90)]
        return [
            (TEXT_CORRUPTIONS[n % 3](text), 0) if n % 4 == 0 else (text, 1)
            for n, text in enumerate(texts)
        ]

    fit_model(spark, QualityModel, make_examples("north"), metadata=["n_chars"]).save(
        spark, str(tmp_path)
    )
    model = QualityModel.load(spark, str(tmp_path))
    assert accuracy(spark, model, make_examples("south")) > 0.95

    texts = [
        None,
        "",
        generate_text(1, 3_000),
        f"{generate_text(2, 300)} {TEXT_CORRUPTIONS[0](generate_text(3, 100_000))}",
    ]
    actual = scores(spark, model, texts)
    assert 0 <= actual[0] == actual[1] <= 1
    df = corpus.with_conflicting_columns(
        corpus.make_numbered_documents(spark, texts[2:] * 2)
    )
    assert (model.keep_good(df).dtypes, values(model.keep_good(df), "doc_id")) == (
        df.dtypes,
        [0, 2],
    )


def test_quality_learns_interaction_between_structure_and_metadata(spark):
    def make_row(doc_id: int) -> tuple:
        text = generate_text(doc_id)
        return make_document(
            doc_id,
            TEXT_CORRUPTIONS[1](text) if doc_id % 2 else text,
            source=[None, "tables"][doc_id // 2 % 2],
        )

    df = corpus.documents(spark, map(make_row, range(400)))
    good_ids = [n for n in range(400) if n % 2 == n // 2 % 2]
    model = QualityModel.fit(
        df,
        make_df(spark, [(n, int(n in good_ids)) for n in range(300)], LABEL_SCHEMA),
        ["source"],
    )
    assert values(model.keep_good(df), "doc_id") == good_ids


@pytest.mark.parametrize("model_class", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    ("examples", "expected"), [([], 0.5), ([("ka ok", 1), (None, 1), ("ka", 1)], 0.8)]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    spark, model_class, examples, expected
):
    assert scores(
        spark, fit_model(spark, model_class, examples), [None, "ka ok"]
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "column", "fold", "least_recall"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.97),
        (queries.toxicity_scores, "toxic", (5, 0), 0.6),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, medium_dir, query, column, fold, least_recall
):
    true_labels = {
        row["doc_id"]: row[column] for row in read_table_rows(medium_dir, "labels")
    }
    predictions = query(spark, medium_dir).collect()
    assert len(predictions) == len(read_table_rows(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    label_pairs = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in predictions
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert np.mean(label_pairs[:, 0] == label_pairs[:, 1]) > 0.95
    assert label_pairs[label_pairs[:, 0] == 1, 1].mean() >= least_recall


def test_held_out_labels_lang_and_source_do_not_leak_into_quality_model(
    spark, small_dir, tmp_path
):
    def flip_held_out_label(row: dict) -> tuple:
        return (
            row["doc_id"],
            row["quality"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1),
            0,
        )

    rows = read_table_rows(small_dir, "documents")
    labels = read_table_rows(small_dir, "labels")
    masked_rows = [
        (row["doc_id"], row["text"], None, None, row["n_chars"])
        for row in reversed(rows)
    ]
    modified_dir = corpus.write_corpus(
        tmp_path, documents=masked_rows, labels=map(flip_held_out_label, labels)
    )
    original_model, modified_model = (
        recipes.fit_quality_model(tables.documents(spark, data_dir), data_dir)
        for data_dir in (small_dir, modified_dir)
    )
    assert all(map(np.array_equal, original_model.machine, modified_model.machine))
