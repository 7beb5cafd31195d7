"""Tests for column expressions on malformed input. All corrupted text here is synthetic."""

import hashlib
import random
from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegerType, StringType

from reviewlake.functions import hashing, ratings, text
from reviewlake.functions.parsing import parse_field
from tests import brute_force
from tests.builders import make_df

ALPHABET = "abC9é     \t\n\v\f\r\xa0.!?-'("

_rng = random.Random(3)
RANDOM_TEXTS = [
    "".join(_rng.choices(ALPHABET, k=_rng.randrange(14))) for _ in range(2000)
]


def evaluate_expression(spark, expression: Column, texts) -> dict:
    return dict(
        make_df(spark, [(value,) for value in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_parse_int_rating_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["", " 3", "+3", "-1", "4.0", "N/A", "٣", "5\n", "99999999999"], -1
    )
    expected = {None: None, "5": 5, "05": 5, "10": 10, "0": 0, **invalid_cases}
    assert (
        evaluate_expression(spark, ratings.parse_int_rating("text"), expected)
        == expected
    )


def test_parse_numeric_rating_accepts_decimals_and_surrounding_spaces(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "+3", "3,5", ".5", "5.", "1e1", "NaN", "\t3", "5\n"]
    )
    expected = {
        " 3 ": 3,
        "4.5": 4.5,
        "-1": -1,
        "99999999999": 99999999999,
        **invalid_cases,
    }
    assert (
        evaluate_expression(spark, ratings.parse_numeric_rating("text"), expected)
        == expected
    )


def test_sentiment_label_maps_only_canonical_ratings(spark):
    expected = {
        "1": 0,
        "2": 0,
        "3": 1,
        "4": 2,
        "5": 2,
        "05": None,
        " 3": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, ratings.sentiment_label("text"), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (StringType(), {"": None, " ": " ", "007": "007"}),
        (
            IntegerType(),
            {"+3": 3, "-03": -3, " 3": None, "3.0": None, "2147483648": None},
        ),
        (
            DateType(),
            {
                "2012-02-29": date(2012, 2, 29),
                "2015-02-29": None,
                "2015": None,
                "2015-2-3": None,
            },
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, expected):
    assert (
        evaluate_expression(spark, parse_field(col("text"), data_type), expected)
        == expected
    )


def test_word_count_equals_whitespace_runs_plus_one(spark):
    expected = {
        None: None,
        **{value: brute_force.word_count(value) for value in RANDOM_TEXTS},
    }
    assert (
        evaluate_expression(spark, text.word_count(col("text")), expected) == expected
    )


def test_has_word_count_between_matches_brute_force(spark):
    expected = {
        value: 3 <= brute_force.word_count(value) <= 4
        for value in [*RANDOM_TEXTS, " a a ", " a a a "]
    }
    assert (
        evaluate_expression(
            spark, text.has_word_count_between(col("text"), 3, 4), expected
        )
        == expected
    )


def test_tokens_split_leading_and_trailing_punctuation_from_words(spark):
    expected = {
        value: brute_force.tokens(value)
        for value in [*RANDOM_TEXTS, "a" + ".-" * 50_000, "a." * 50_000 + "a"]
    }
    assert evaluate_expression(spark, text.tokens(col("text")), expected) == expected


def test_sentences_split_on_terminal_punctuation_followed_by_whitespace(spark):
    expected = {
        " Mr. X  won!\n4.5 stars?\xa0Yes. ": ["Mr.", "X  won!", "4.5 stars?\xa0Yes."],
        " \t": None,
    }
    assert evaluate_expression(spark, text.sentences(col("text")), expected) == expected


def test_seeded_hash_is_reproducible_outside_spark(spark):
    expected = {
        key: int(hashlib.md5(f"42{key}".encode()).hexdigest()[:8], 16)
        for key in ("", "R1", "é👍")
    }
    assert (
        evaluate_expression(spark, hashing.seeded_hash(col("text")), expected)
        == expected
    )


def test_row_fingerprint_distinguishes_null_empty_and_shifted_values(spark):
    pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("A", ""),
    ]
    df = make_df(spark, pairs * 2, "one string, other string")
    assert df.select(hashing.row_fingerprint(df.columns)).distinct().count() == len(
        pairs
    )
