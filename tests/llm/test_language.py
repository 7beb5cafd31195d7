"""Tests for forward-backward against brute-force path enumeration, and for language identification on unseen text."""

import zlib
from itertools import product

import numpy as np
import pytest

from reviewlake.llm import chains, queries, ragged
from reviewlake.llm.language import LanguageModel
from tests.builders import read_table_rows
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text

# A word that appears in every synthetic language.
SHARED_WORD = "taxi"


def identify_languages(spark, model: LanguageModel, texts: list) -> list[tuple]:
    df = corpus.with_conflicting_columns(corpus.make_numbered_documents(spark, texts))
    return [
        tuple(prediction)
        for _, prediction in values(
            df.withColumn("found", model.identify()), "doc_id", "found"
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    languages = enumerate(list(corpus.SYLLABLES) * 15)
    rows = [
        make_document(
            n,
            f"{generate_text(n, 20, lang)} {SHARED_WORD} {generate_text(n + 50, 20, lang)}",
            lang,
        )
        for n, lang in languages
    ]
    edge_cases = [
        rows[0],
        make_document(90, None),
        make_document(91, "zzz", None),
        make_document(None, "qqq"),
        make_document(92, "42", "digits"),
    ]
    return LanguageModel.fit(
        corpus.with_conflicting_columns(corpus.documents(spark, rows + edge_cases)),
        steps=40,
    )


@pytest.mark.parametrize("stretch", [1, 2, chains.SEGMENT_LENGTH])
def test_marginals_and_expected_transitions_match_brute_force(stretch):
    rng = np.random.default_rng(1)
    offsets = ragged.sizes_to_offsets(np.array([2, 0, 5, 1, 5, 3]))
    potentials = rng.random((offsets[-1], 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for positions in filter(len, np.split(np.arange(offsets[-1]), offsets)):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )

    messages = chains.forward_backward(potentials, offsets, transitions, stretch)
    assert messages.marginals() == pytest.approx(marginals)
    assert chains.expected_transitions(
        messages, potentials, offsets, transitions
    ) == pytest.approx(transition_counts)


@pytest.mark.parametrize("switching", [0.1, 1e-6])
def test_segmented_forward_backward_preserves_long_range_dependencies(switching):
    offsets = ragged.sizes_to_offsets(np.array([0, 700, 33, 32]))
    potentials = np.ones((765, 3))
    potentials[::300] = np.random.default_rng(2).random((3, 3))
    transitions = np.eye(3) + switching
    segmented, unsegmented = (
        chains.forward_backward(potentials, offsets, transitions, segment_length)
        for segment_length in (32, 1_000)
    )
    assert segmented.marginals() == pytest.approx(unsegmented.marginals(), rel=1e-10)


def test_labels_code_switched_text_and_resolves_shared_word_from_context(spark, model):
    spans = [
        (
            lang,
            f"{generate_text(900, 5, lang)} {SHARED_WORD}, {generate_text(901, 5, lang)}!",
        )
        for lang in ("north", "east", "south")
    ]
    df = corpus.make_numbered_documents(spark, [" ".join(text for _, text in spans)])
    labelled_words = df.select(model.label_words()).first()[0]
    assert [word.lang for word in labelled_words] == [
        lang for lang, _ in spans for _ in range(11)
    ]
    assert [word.word for word in labelled_words[5::11]] == [SHARED_WORD] * 3
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_identify_handles_edge_case_texts(spark, model):
    late_majority_text = (
        f"{generate_text(1, 10_000, 'north')} {generate_text(2, 30_000, 'south')}"
    )
    predictions = identify_languages(
        spark, model, [None, "", "12 … ́ 😀", "ЖАНИ", "ЖАНИ", late_majority_text]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3] == pytest.approx(predictions[4])
    assert [predictions[3][0], *predictions[5]] == [
        "east",
        "south",
        pytest.approx(0.75, abs=0.01),
    ]


def test_filter_drops_texts_without_dominant_language(spark, model):
    multilingual_text = " ".join(
        generate_text(3, 20, lang) for lang in corpus.SYLLABLES
    )
    df = corpus.with_conflicting_columns(
        corpus.make_numbered_documents(
            spark,
            [
                None,
                "1 2 3",
                multilingual_text,
                f"{generate_text(4)} {generate_text(5, 9, 'east')}",
            ],
        )
    )
    filtered_df = model.keep_identified(df)
    assert (filtered_df.dtypes, values(filtered_df, "doc_id")) == (df.dtypes, [3])
    assert model.keep_identified(df.limit(0)).collect() == []


def test_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert all(map(np.array_equal, LanguageModel.load(spark, str(tmp_path)), model))


def test_save_does_not_overwrite_non_empty_directory(spark, model, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [([], ("und", 0.0)), ([None], ("und", 0.0)), (["ka"], ("north", 1.0))],
)
def test_fit_with_fewer_than_two_languages(spark, texts, expected):
    assert identify_languages(
        spark,
        LanguageModel.fit(corpus.make_numbered_documents(spark, texts)),
        ["la mi"],
    ) == [expected]


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
