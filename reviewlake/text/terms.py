"""Term extraction: strip leading and trailing punctuation from each word, lemmatise it once, then normalise it.

A document is any row with a ``review_body``. Each row is processed independently, so documents need no key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType

from reviewlake.functions.text import normalise_word, pieces, strip_punctuation
from reviewlake.operators.joins import fits_broadcast, lookup_join
from reviewlake.settings import LEXICON_BYTES
from reviewlake.text.batches import TermBatch
from reviewlake.workspace import stage

DOCUMENT_ID_COLUMN = "_document"
BAG_OF_WORDS_TYPE = "array<struct<term:string,tf:int>>"


def with_document_ids(documents: DataFrame) -> DataFrame:
    """Add a unique id in ``DOCUMENT_ID_COLUMN``. The result is materialised so task retries cannot change the ids."""
    return stage(
        documents.withColumn(DOCUMENT_ID_COLUMN, monotonically_increasing_id())
    )


class TermExtractor:
    """Adds term columns to documents, given a lemma dictionary with ``form`` and ``lemma`` columns.

    Spark cannot look up array elements in a table without exploding the array and shuffling to regroup the rows. To
    avoid that shuffle, a dictionary within the size limit is broadcast to the Python workers and the text is
    processed map-side. Larger dictionaries fall back to a join.
    """

    def __init__(self, lemmas: DataFrame):
        self.lemmas = lemmas

    def with_terms(self, documents: DataFrame) -> DataFrame:
        """Add a ``terms`` array in text order. A null body yields an empty array."""
        return self.with_summary(documents, "terms", "array<string>", TermBatch.lists)

    def with_term_count(self, documents: DataFrame) -> DataFrame:
        return self.with_summary(documents, "term_count", "int", TermBatch.lengths)

    def with_bag(self, documents: DataFrame) -> DataFrame:
        """Add a ``bag`` column holding each distinct ``term`` in the document and its term frequency, ``tf``."""
        return self.with_summary(documents, "bag", BAG_OF_WORDS_TYPE, TermBatch.bags)

    def with_summary(
        self,
        documents: DataFrame,
        name: str,
        data_type: DataType | str,
        summarise: Callable[[TermBatch], pa.Array],
    ) -> DataFrame:
        """Add a column computed by applying ``summarise`` to each batch of terms."""
        df, input_col, decode = self._term_source(documents)

        def summarise_batch(column: pa.Array) -> pa.Array:
            return summarise(decode(column))

        # Marked nondeterministic only so that a filter on the result doesn't evaluate the UDF a second time.
        summary = arrow_udf(summarise_batch, data_type).asNondeterministic()(input_col)
        return df.select(*documents.columns, summary.alias(name))

    def count_terms(self, documents: DataFrame, group: str | None = None) -> DataFrame:
        """Count occurrences (``total_count``) and documents (``doc_count``) per ``term`` and optional ``group``.

        The row with a null term holds the total occurrences and the number of documents with at least one term.
        Each batch is pre-aggregated map-side, so Spark receives one row per distinct term in it, not per occurrence.
        """
        grouped = documents.select(
            (col(group) if group else lit(0)).alias("group"), "review_body"
        )
        schema = f"group {grouped.dtypes[0][1]}, term string, total_count bigint, doc_count bigint"
        partial_counts = self.map_batches(
            grouped,
            lambda terms, batch: terms.totals(batch["group"]),
            schema,
            ["group"],
        )
        sums = (F.sum(name).alias(name) for name in ("total_count", "doc_count"))
        counts = partial_counts.groupBy("group", "term").agg(*sums)
        return (
            counts.withColumnRenamed("group", group) if group else counts.drop("group")
        )

    def map_batches(
        self,
        documents: DataFrame,
        func: Callable[[TermBatch, pa.RecordBatch], pa.Table],
        schema: str,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``func`` to each batch's terms and ``columns``, and return the resulting rows."""
        df, input_col, decode = self._term_source(documents)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from func(decode(batch[input_col]), batch).to_batches()

        return df.select(*columns, input_col).mapInArrow(process_batches, schema)

    def _term_source(
        self, documents: DataFrame
    ) -> tuple[DataFrame, str, Callable[[pa.Array], TermBatch]]:
        """Return the input DataFrame, the column to pass to Python workers, and a function to decode it into terms."""
        dictionary = self._dictionary
        if dictionary is None:
            return self._with_joined_terms(documents), "_terms", TermBatch.from_lists
        return (
            documents,
            "review_body",
            lambda bodies: TermBatch.from_bodies(bodies, *dictionary.value),
        )

    @cached_property
    def _dictionary(self) -> Broadcast | None:
        if not fits_broadcast(self.lemmas, LEXICON_BYTES):
            return None
        table = self.lemmas.select("form", "lemma").toArrow()
        return self.lemmas.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in table]
        )

    def _with_joined_terms(self, documents: DataFrame) -> DataFrame:
        with_ids = with_document_ids(documents)
        exploded = with_ids.select(
            DOCUMENT_ID_COLUMN,
            posexplode(pieces(col("review_body"))).alias("position", "piece"),
        )
        forms = exploded.select(
            DOCUMENT_ID_COLUMN,
            "position",
            strip_punctuation(col("piece")).alias("form"),
        )
        ordered_terms = sort_array(collect_list(struct("position", "term")))["term"]
        terms = (
            lookup_join(forms, self.lemmas, "form")
            .withColumn("term", normalise_word(coalesce("lemma", "form")))
            .groupBy(DOCUMENT_ID_COLUMN)
            .agg(array_remove(ordered_terms, "").alias("_terms"))
        )
        return with_ids.join(terms, DOCUMENT_ID_COLUMN, "left")
