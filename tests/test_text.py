"""Test term extraction, document vectors, vocabularies and word vector training. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, CountVectorizer

from reviewlake.queries import text as queries
from reviewlake.schema import LEMMA_SCHEMA
from reviewlake.session import session_settings
from reviewlake.settings import BROADCAST_BYTES, LEXICON_BYTES
from reviewlake.text import embeddings
from reviewlake.text.batches import TermBatch
from reviewlake.text.terms import TermExtractor
from reviewlake.text.vocabulary import VOCABULARY_SIZE, fit_vocabulary
from tests import brute_force, odd_shop
from tests.builders import make_df
from tests.compare import assert_same_rows, values

LEMMAS = {"a": "b", "b": "ab", "B": "A 9", "é": "e", "9": "nine", "ba": "?"}
VECTORS = {"b": [1.0, 0.1], "ab": [-3.0, 0.7], "a": [1e9, 0.3], "B": [5.0, 5.0]}
ALPHABET = "aabB9é  \t\n\xa0.-'("

review_bodies_strategy = st.lists(
    st.none() | st.text(ALPHABET, max_size=20), max_size=8
)


def make_term_batch(texts: list[str | None]) -> TermBatch:
    return TermBatch.from_bodies(
        pa.array(texts, pa.string()), pa.array(LEMMAS), pa.array(LEMMAS.values())
    )


def documents(spark, texts):
    return make_df(spark, enumerate(texts), "number int, review_body string")


@pytest.fixture
def extractor(spark) -> TermExtractor:
    return TermExtractor(make_df(spark, LEMMAS.items(), LEMMA_SCHEMA))


@settings(deadline=None, database=None)
@given(review_bodies_strategy)
def test_term_batch_matches_reference_terms_and_frequencies(texts):
    expected = [brute_force.extract_terms(text, LEMMAS) for text in texts]
    bags = [
        {entry["term"]: entry["tf"] for entry in bag}
        for bag in make_term_batch(texts).bags().to_pylist()
    ]
    assert make_term_batch(texts).lists().to_pylist() == expected
    assert bags == [{term: terms.count(term) for term in terms} for terms in expected]


@settings(deadline=None, database=None)
@given(review_bodies_strategy)
def test_mean_vector_treats_unknown_terms_as_zeros_and_ignores_word_order(texts):
    lookup = pa.array(VECTORS), np.array(list(VECTORS.values()))
    means = make_term_batch(texts).mean_vectors(*lookup)
    assert means == make_term_batch(
        [text and " ".join(text.split(" ")[::-1]) for text in texts]
    ).mean_vectors(*lookup)
    for text, mean in zip(texts, means.to_pylist()):
        terms = brute_force.extract_terms(text, LEMMAS)
        assert (mean["term_count"], mean["known_count"]) == (
            len(terms),
            sum(term in VECTORS for term in terms),
        )
        assert mean["avg_wordvec"] == pytest.approx(
            brute_force.mean_vector(terms or ["none"], VECTORS)
        )


@pytest.mark.parametrize("lexicon_bytes", [0, LEXICON_BYTES.default])
def test_join_and_broadcast_lemma_lookups_return_same_terms(
    spark, extractor, set_limit, lexicon_bytes
):
    set_limit(LEXICON_BYTES, lexicon_bytes)
    rng = random.Random(1)
    texts = [
        None,
        *odd_shop.EDGE_CASE_BODIES,
        *("".join(rng.choices(ALPHABET, k=12)) for _ in range(500)),
    ]
    actual = values(extractor.with_terms(documents(spark, texts)), "number", "terms")
    assert actual == [
        (i, brute_force.extract_terms(text, LEMMAS)) for i, text in enumerate(texts)
    ]


def test_vocabulary_matches_mllib(spark, extractor):
    texts = documents(spark, [row["review_body"] for row in odd_shop.REVIEWS])
    terms_df = extractor.with_terms(texts).filter("size(terms) > 0")
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts").fit(terms_df)
    idf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(vectorizer.transform(terms_df))
        .idf
    )
    vocabulary = fit_vocabulary(extractor.count_terms(texts))
    assert dict(values(vocabulary, "term", "idf")) == pytest.approx(
        dict(zip(vectorizer.vocabulary, idf))
    )


def test_vocabulary_size_limit_keeps_most_frequent_terms(spark, extractor):
    vocabulary = fit_vocabulary(
        extractor.count_terms(documents(spark, ["z z y x", "z w"])), size=3
    )
    assert values(vocabulary, "term_index", "term", "total_count") == [
        (0, "z", 3),
        (1, "w", 1),
        (2, "x", 1),
    ]


@pytest.fixture
def phrases(spark):
    """Return phrases about pets and tools, with separate context words for each topic."""
    rng = random.Random(2)
    topics = (["my", "our"], ["cat", "dog"], ["sleeps", "eats"]), (
        ["the", "this"],
        ["saw", "drill"],
        ["cuts", "rusts"],
    )
    return documents(
        spark,
        [" ".join(map(rng.choice, rng.choice(topics))) for _ in range(600)]
        + ["rare cat"],
    )


def test_words_with_same_context_are_nearest_neighbours(extractor, phrases):
    vectors = dict(embeddings.learn_word_vectors(phrases, extractor).collect())
    assert "rare" not in vectors
    for word, neighbour in (("cat", "dog"), ("saw", "drill"), ("cuts", "rusts")):
        assert (
            max(
                vectors.keys() - {word},
                key=lambda other: np.dot(vectors[word], vectors[other]),
            )
            == neighbour
        )


def test_word_vectors_are_independent_of_partitioning(extractor, phrases):
    single_partition, multi_partition = (
        embeddings.learn_word_vectors(phrases.repartition(n), extractor, length=4)
        for n in (1, 5)
    )
    assert_same_rows(single_partition, multi_partition, tolerance=1e-4)


def test_every_word_gets_a_vector_when_vocabulary_exceeds_broadcast_limit(
    spark, extractor, set_limit
):
    set_limit(BROADCAST_BYTES, 1_000_000)
    word_expr = (
        "concat('w', translate(string(id * 10 + place), '0123456789', 'abcdefghij'))"
    )
    text_expr = f"array_join(transform(sequence(0, 9), place -> {word_expr}), ' ') AS review_body"
    texts = spark.range(VOCABULARY_SIZE // 10 + 100, numPartitions=4).selectExpr(
        text_expr
    )
    assert (
        embeddings.learn_word_vectors(texts, extractor, length=2, min_count=1).count()
        == 10 * texts.count()
    )


def test_dense_conversion_uses_bounded_memory(spark, extractor, monkeypatch):
    original_dense = embeddings._dense

    def dense_with_memory_limit(entries: pa.ListArray) -> np.ndarray:
        matrix = original_dense(entries)
        if matrix.nbytes > 10_000_000:
            raise MemoryError(f"{len(entries)} words at once")
        return matrix

    monkeypatch.setattr(embeddings, "_dense", dense_with_memory_limit)
    word_expr = "translate(string(id div 2), '0123456789', 'abcdefghij')"
    texts = spark.range(3000).selectExpr(
        f"concat(if(id % 2 = 0, 'x', 'y'), {word_expr}, ' z', {word_expr}) AS review_body"
    )
    vectors = dict(
        embeddings.learn_word_vectors(texts, extractor, min_count=1).collect()
    )
    assert len(vectors) == 4500
    x_vectors, y_vectors = (
        [vectors[word] for word in sorted(vectors) if word[0] == prefix]
        for prefix in "xy"
    )
    assert np.any(x_vectors) and np.allclose(x_vectors, y_vectors, atol=1e-6)


def test_gram_matrix_processes_dense_sketches_in_bounded_batches(
    spark, extractor, monkeypatch
):
    original_gram = embeddings._gram

    def gram_with_memory_limit(entries: pa.ListArray) -> np.ndarray:
        if entries.nbytes > 6_000_000:
            raise MemoryError(f"{entries.nbytes} bytes at once")
        return original_gram(entries)

    monkeypatch.setattr(embeddings, "_gram", gram_with_memory_limit)
    word_expr = "concat('w', translate(string(pmod(hash(id, place), 1500)), '0123456789', 'abcdefghij'))"
    texts = spark.range(2500).selectExpr(
        f"array_join(transform(sequence(1, 100), place -> {word_expr}), ' ') review_body"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert embeddings.learn_word_vectors(texts, extractor).count() == 1500


def test_vectors_trained_on_edge_case_reviews_match_pretrained_schema_and_shape(
    spark, odd_dir
):
    vectors_df = queries.word_vectors_train(spark, odd_dir)
    tokens, vectors = zip(*vectors_df.collect())
    assert vectors_df.dtypes == [("token", "string"), ("vector", "array<float>")]
    assert np.shape(vectors) == (len(set(tokens)), 100)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)


def test_empty_input_returns_no_vectors(spark, empty_dir):
    assert queries.word_vectors_train(spark, empty_dir).isEmpty()
