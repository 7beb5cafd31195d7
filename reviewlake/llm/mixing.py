"""Resample the sources of a corpus to target weights, with exact word budgets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from reviewlake.functions.hashing import SEED
from reviewlake.llm.ledger import ROW_KEY, add_prefix_sum, row_key
from reviewlake.llm.words import ASCII_WHITESPACE, word_count
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint


@dataclass(frozen=True)
class SourceMix:
    """The sampling plan computed by :func:`mix_sources` for the documents in ``corpus``."""

    corpus: DataFrame
    ledger: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        rows = self.ledger.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        words_taken = expr(
            "epochs * size + greatest(0, least(size, remainder - copy * size))"
        )
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "source",
        )

    def documents(self, length_column: str | None = None) -> DataFrame:
        """Return the mixed corpus with its original columns, repeating each document as often as it is sampled.

        The document that exhausts a source's budget is truncated after the last word that fits. If ``length_column``
        is given, it is set to that document's truncated length in characters.

        Each row's repeat count comes from comparing its hash with its source's cutoff. The corpus is therefore
        joined to one row per source rather than the full ledger, so texts are not shuffled at any corpus size.
        """
        sort_key = array(*_sampling_order(self.seed))
        boundary_docs = self.ledger.filter("remainder >= 0 AND remainder < words")
        cutoffs = checkpoint(
            boundary_docs.select(
                "source_key",
                sort_key.alias("cut"),
                "epochs",
                "remainder",
                "size",
                "copies",
            )
        )
        keyed = self.corpus.select(
            struct("*").alias("row"),
            _source_join_key().alias("source_key"),
            *_document_key(),
        )
        rows = lookup_join(
            keyed.filter(col("row.text").rlike(f"[^{ASCII_WHITESPACE}]")),
            cutoffs,
            "source_key",
            "inner",
        )

        at_cutoff = (sort_key == col("cut")) & (col("remainder") > 0)
        repeat_count = col("epochs") + (sort_key < col("cut")).cast("int")
        full_copies = array_repeat(lit(None).cast("bigint"), repeat_count.cast("int"))
        remaining_budgets = sequence("remainder", lit(1), -col("size"))
        word_limits = when(
            at_cutoff & (col("copies") == 1), concat(full_copies, remaining_budgets)
        ).otherwise(full_copies)
        sampled = rows.withColumn("left", explode(word_limits))
        if not cutoffs.filter("copies > 1 AND remainder > 0").isEmpty():
            # Duplicates at the cutoff are indistinguishable, so keep one and expand it over the remaining budget.
            deduplicated = rows.filter(at_cutoff & (col("copies") > 1)).dropDuplicates(
                ["source_key"]
            )
            sampled = sampled.unionByName(
                deduplicated.withColumn("left", explode(remaining_budgets))
            )

        text = _truncate_to_words("row.text", "left")
        truncated = col("row").withField("text", text)
        if length_column:
            truncated = truncated.withField(
                length_column,
                length(text).cast(self.corpus.schema[length_column].dataType),
            )
        return sampled.select(
            when(expr("left < size"), truncated).otherwise(col("row")).alias("row")
        ).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = SEED,
) -> SourceMix:
    """Sample ``share`` times the corpus's word count, split across sources by ``weights`` (``source``, ``weight``).

    Each source's target is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others
    by weight. A source is repeated for as many full epochs as fit its target, rounded to whole words. To fill the
    remainder, its documents are sorted by a seeded hash and cut off where their prefix sum reaches the budget. A
    source may span any number of partitions, and the result is independent of partitioning and row order.

    ``documents`` requires ``doc_id``, ``source`` and ``text``; other columns are preserved regardless of their names.
    Null is a valid source or id. A text that is null or has no words has size 0 and is never sampled. Duplicate rows
    all count. A source without a positive weight is not sampled, and multiple weights for a source are summed. An
    empty corpus gives an empty mix.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative and max_epochs must be positive")
    doc_sizes = documents.select(
        *_document_key(), "doc_id", "source", word_count("text").alias("size")
    )
    entries = doc_sizes.groupBy(*doc_sizes.columns).agg(
        count("*").alias("copies"), F.sum("size").alias("words")
    )
    order_by = ["source", *_sampling_order(seed)]
    ledger, corpus_size = add_prefix_sum(
        checkpoint(entries), order_by, "words", "start"
    )
    ledger = ledger.withColumn("source_key", _source_join_key())

    source_sizes = ledger.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.min("start").alias("source_start")
    )
    grouped_weights = weights.filter("weight > 0").groupBy(
        _source_join_key().alias("source_key")
    )
    sources = checkpoint(
        source_sizes.join(
            grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
    )
    targets = sources.withColumn(
        "target", _capped_target(sources, share * corpus_size, max_epochs)
    )

    budget = "bigint(round(target))"
    source_size = "greatest(source_size, 1)"
    cutoff_columns = {
        "epochs": expr(f"{budget} div {source_size}"),
        "remainder": expr(f"{budget} % {source_size} - (start - source_start)"),
    }
    return SourceMix(
        documents,
        lookup_join(ledger, targets, "source_key", "inner").withColumns(cutoff_columns),
        seed,
    )


def _capped_target(sources: DataFrame, total_words: float, max_epochs: float) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_rate = (
            (total_words - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return least(cap, coalesce(weight * rate, lit(0.0)))
        rate = next_rate


def _document_key() -> list[Column]:
    return row_key("doc_id", "source", "text")


def _sampling_order(seed: int) -> list[Column]:
    """Return the sort columns for a source's documents: a seeded hash, with the row key as tiebreaker."""
    return [xxhash64(lit(seed), *ROW_KEY), *map(col, ROW_KEY)]


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _truncate_to_words(text_column: str, count_column: str) -> Column:
    segments = split(text_column, f"(?<=[^{ASCII_WHITESPACE}])(?=[{ASCII_WHITESPACE}])")
    return array_join(F.slice(segments, 1, col(count_column).cast("int")), "")
