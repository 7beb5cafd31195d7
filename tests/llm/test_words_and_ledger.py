"""Tests for tokenisation and prefix sums against pure-Python reference implementations."""

import re
import unicodedata
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, unhex

from reviewlake.llm import ragged, words
from reviewlake.llm.ledger import add_prefix_sum
from tests.compare import values

texts = st.lists(
    st.text(
        st.sampled_from("aB9 \t\n\x0b\x1c\xa0é…日😀́.") | st.characters(codec="utf-8")
    ),
    min_size=1,
)


def as_lists(tokenised: words.TokenisedTexts) -> list[list[str]]:
    return ragged.to_list_array(*tokenised).to_pylist()


@settings(deadline=None, database=None)
@given(texts)
def test_split_words_splits_on_ascii_whitespace_and_text_boundaries(batch):
    sliced = pa.array(["skipped", *batch])[1:]
    assert as_lists(words.split_words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in batch
    ]


@settings(deadline=None, database=None)
@given(texts)
def test_split_terms_returns_runs_of_given_unicode_categories(batch):
    def extract_terms(text: str) -> list[str]:
        groups = groupby(text, lambda char: unicodedata.category(char)[0] in "LN")
        return ["".join(chars) for is_term, chars in groups if is_term]

    assert as_lists(words.split_terms(pa.array(batch), "LN")) == list(
        map(extract_terms, batch)
    )


def test_invalid_utf8_does_not_fail_task(spark):
    # The string deliberately contains an invalid UTF-8 byte (0xFF).
    malformed_df = spark.range(1).select(
        unhex(lit("61FF2062")).cast("string").alias("text")
    )
    terms_col = words.apply_text_udf(
        lambda batch: ragged.to_list_array(*words.split_terms(batch, "L")),
        "array<string>",
        "text",
    )
    assert malformed_df.select(terms_col).first()[0] == ["a", "b"]


@pytest.mark.usefixtures("many_tasks")
def test_prefix_sum_accumulates_across_partitions(spark):
    df = spark.range(500, numPartitions=3).select(
        (-col("id")).alias("key"), (col("id") % 7).alias("amount")
    )
    result = add_prefix_sum(df, ["key"], "amount", "before")
    expected = list(accumulate((i % 7 for i in reversed(range(500))), initial=0))
    assert [
        prefix_sum for _, prefix_sum in values(result.rows, "key", "before")
    ] == expected[:-1]
    assert result.total == expected[-1]
    assert result.rows.select(spark_partition_id()).distinct().count() > 1
