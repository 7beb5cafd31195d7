"""Per-stage and end-to-end tests for the pipeline, using a synthetic corpus with known edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from reviewlake.llm import tables
from reviewlake.workspace import stage
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text

LANGUAGES = list(corpus.SYLLABLES)
CLEAN_DOCS = [
    make_document(
        n,
        generate_text(n, 100, LANGUAGES[n % 3]),
        LANGUAGES[n % 3],
        ["a", "b", None][n // 30],
    )
    for n in range(90)
]
LOW_QUALITY_DOCS = [
    make_document(n, generate_text(n).upper().replace(" ", "!! "))
    for n in range(100, 130)
]
MIXED_LANGUAGE_DOC = make_document(
    200, " ".join(generate_text(200, 33, language) for language in LANGUAGES), None
)
LONG = make_document(201, generate_text(201, 3_000), source="a")
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    make_document(202, CLEAN_DOCS[1][1], None),
    make_document(203, f"{LONG[1]} ok"),
]
BLANK_DOCS = [make_document(204, None, None, None), make_document(205, "")]
LABELS = [
    (row[0], int(row not in LOW_QUALITY_DOCS), 0)
    for row in (*CLEAN_DOCS, *LOW_QUALITY_DOCS, LONG)
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        MIXED_LANGUAGE_DOC,
        LONG,
        *DUPLICATE_DOCS,
        *BLANK_DOCS,
    ]
    corpus_dir = corpus.write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=LABELS
    )
    stage_outputs = {
        "input": (
            docs_df := corpus.with_conflicting_columns(
                tables.documents(spark, corpus_dir)
            )
        )
    }
    for name, apply_stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = stage(apply_stage(spark, docs_df, corpus_dir))
    return stage_outputs


def test_all_stages_except_last_preserve_schema(outputs):
    assert list(outputs) == [
        "input",
        "quality",
        "language",
        "near_dedup",
        "mixing",
        "bpe",
    ]
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )


def test_each_filter_drops_only_its_target_documents(outputs):
    def get_sorted_ids(*rows: tuple) -> list[int]:
        return sorted(row[0] for row in rows)

    assert values(
        outputs["quality"].filter("length(text) > 0"), "doc_id"
    ) == get_sorted_ids(*CLEAN_DOCS, MIXED_LANGUAGE_DOC, LONG, *DUPLICATE_DOCS)
    assert values(outputs["language"], "doc_id") == get_sorted_ids(
        *CLEAN_DOCS, LONG, *DUPLICATE_DOCS
    )
    assert values(outputs["near_dedup"], "doc_id") == get_sorted_ids(*CLEAN_DOCS, LONG)


def test_mixing_meets_source_word_budgets_exactly(outputs):
    word_counts = Counter(
        row.source for row in outputs["mixing"].collect() for _ in row.text.split()
    )
    assert word_counts == {"a": 9_000, "b": 3_000, None: 6_000}


def test_every_mixed_row_is_tokenised(outputs, tokenizer):
    mixed_rows = values(outputs["mixing"], "doc_id", "text")
    expected = sorted(
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed_rows
    )
    assert values(outputs["bpe"], "doc_id", "token_ids") == expected
    assert outputs["bpe"].filter("n_tokens != size(token_ids)").isEmpty()


@pytest.mark.parametrize("rows", [[], BLANK_DOCS])
def test_empty_or_blank_corpus_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, corpus.write_corpus(tmp_path, documents=rows)
        ).collect()
        == []
    )
