"""Vocabulary fitting and tf-idf weights. ``counts`` arguments are the output of :meth:`TermExtractor.count_terms`."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, isnotnull, isnull, log

from reviewlake.operators.joins import lookup_join
from reviewlake.operators.numbering import add_row_numbers
from reviewlake.workspace import checkpoint

VOCABULARY_SIZE = 2**18
MIN_TERM_SHARE = 0.001


def fit_vocabulary(counts: DataFrame, size: int | None = VOCABULARY_SIZE) -> DataFrame:
    """Return the ``size`` most frequent terms with ``term_index``, ``total_count``, ``doc_count`` and ``idf``.

    If ``size`` is None, return all terms.
    """
    counts = checkpoint(counts)
    totals = counts.filter(isnull("term")).select("doc_count").first()
    ranked = add_row_numbers(
        counts.filter(isnotnull("term")), [desc("total_count"), "term"], "term_index"
    ).rows
    top_terms = ranked if size is None else ranked.filter(col("term_index") < size)
    return top_terms.select(
        "term",
        col("term_index").cast("int"),
        "total_count",
        "doc_count",
        log(((totals.doc_count if totals else 0) + 1) / (col("doc_count") + 1)).alias(
            "idf"
        ),
    )


def count_terms_from_bags(documents: DataFrame) -> DataFrame:
    """Compute the same counts as :meth:`TermExtractor.count_terms` from existing ``bag`` and ``term_count`` columns."""
    total_entry = "named_struct('term', string(null), 'tf', term_count)"
    entries = documents.filter("term_count > 0").selectExpr(
        f"inline(array_append(bag, {total_entry}))"
    )
    return entries.groupBy("term").agg(
        F.sum("tf").alias("total_count"), count("*").alias("doc_count")
    )


def collect_vocabulary(vocabulary: DataFrame) -> pa.Table:
    """Collect ``term`` and ``idf`` of a size-capped vocabulary to the driver. Row position equals ``term_index``."""
    return (
        vocabulary.select("term_index", "term", "idf")
        .toArrow()
        .sort_by("term_index")
        .combine_chunks()
    )


def compute_tfidf(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per document and vocabulary term in its ``bag``, with ``term_index``, ``tf`` and ``tfidf``."""
    passthrough_cols = [name for name in documents.columns if name != "bag"]
    entries = documents.select(*passthrough_cols, inline("bag"))
    matched = lookup_join(
        entries, vocabulary.select("term", "term_index", "idf"), "term", "inner"
    )
    return matched.select(
        *passthrough_cols,
        "term",
        "term_index",
        "tf",
        (col("tf") * col("idf")).alias("tfidf"),
    )


def find_frequent_terms(
    counts: DataFrame, group: str, min_share: float = MIN_TERM_SHARE
) -> DataFrame:
    """Return the terms in each ``group`` that account for at least ``min_share`` of its ``total_terms``.

    Despite its name, ``estimated_count`` is exact: counts pre-aggregated per batch shuffle no more data than
    approximate sketches would.
    """
    counts = checkpoint(
        counts.select(group, "term", col("total_count").alias("estimated_count"))
    )
    totals = counts.filter(isnull("term")).select(
        group, col("estimated_count").alias("total_terms")
    )
    terms = lookup_join(counts.filter(isnotnull("term")), totals, group, "inner")
    return terms.filter(col("estimated_count") / col("total_terms") >= min_share)
