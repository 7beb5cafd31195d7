"""Near-duplicate document detection using SimHash."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct

from reviewlake.llm import ragged, words
from reviewlake.llm.components import connected_components
from reviewlake.llm.ledger import ROW_KEY, join_by_row_key, row_key
from reviewlake.llm.popcount_grid import BITS, find_near_duplicate_edges
from reviewlake.operators.joins import lookup_join
from reviewlake.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

# Maximum number of shingles materialised at a time, regardless of text length.
_SHINGLES_AT_ONCE = 100_000


@dataclass(frozen=True)
class NearDuplicates:
    """The near-duplicate groups that :func:`find_near_duplicates` found in ``corpus``."""

    corpus: DataFrame
    ledger: DataFrame

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (the minimum id in its group)."""
        groups = self.ledger.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), count("*").alias("rows")
        )
        joined = lookup_join(
            self.ledger, checkpoint(groups.filter("rows > 1").drop("rows")), "root"
        )
        return joined.select(
            "doc_id",
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the corpus, keeping its original columns and the row with the minimum id in each group.

        The corpus is joined only to the keys of the rows to drop, so texts are shuffled only if there are too many
        keys to broadcast.
        """
        key_counts = checkpoint(
            self.ledger.groupBy("root", "doc_id", *ROW_KEY).agg(
                count("*").alias("copies")
            )
        )
        first_row = F.min(struct(isnull("doc_id"), "doc_id", *ROW_KEY, "copies")).alias(
            "first"
        )
        groups = key_counts.groupBy("root").agg(
            first_row, F.sum("copies").alias("rows")
        )
        keys_to_keep = checkpoint(
            groups.filter("rows > 1")
            .select("root", "first.*")
            .select("root", *ROW_KEY, "copies")
        )
        members = lookup_join(key_counts, keys_to_keep.select("root"), "root", "semi")
        keys_to_drop = checkpoint(
            members.join(
                keys_to_keep.filter("copies = 1"), list(ROW_KEY), "anti"
            ).select(*ROW_KEY)
        )

        keyed_rows = self.corpus.select(
            struct("*").alias("row"), *row_key("doc_id", "text")
        )
        deduplicated = lookup_join(keyed_rows, keys_to_drop, ROW_KEY, "anti").select(
            "row"
        )
        keys_to_restore = keys_to_keep.filter("copies > 1")
        if not keys_to_restore.isEmpty():
            # Exact duplicates share a row key, so the anti join also dropped their representative. Restore one copy.
            deduplicated = deduplicated.unionByName(
                join_by_row_key(keyed_rows, keys_to_restore).select("row")
            )
        return deduplicated.select("row.*")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> NearDuplicates:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a large group of exact
    duplicates costs the same as one document.

    ``documents`` requires ``doc_id`` and ``text``; other columns are preserved regardless of their names. Null and
    blank texts have a fingerprint of zero and are matched like any other. Identical rows are treated as duplicates.
    Null ids sort last, and a hash of the text breaks ties between equal ids. An empty corpus produces no groups.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint(
        documents.select("doc_id", *row_key("doc_id", "text"), fingerprint_col)
    )
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = lookup_join(fingerprints, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return NearDuplicates(documents, grouped)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII letters are
    lowercased and the words of a shingle are joined by a single space. A text with fewer than ``shingle_words`` words
    produces one shingle, and a text without words produces none.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return words.apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    tokens = words.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(tokens.bounds)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    shingle_offsets = ragged.sizes_to_offsets(shingle_counts)

    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for start in range(0, shingle_offsets[-1], _SHINGLES_AT_ONCE):
        chunk_offsets = np.clip(shingle_offsets - start, 0, _SHINGLES_AT_ONCE)
        text_indices = ragged.parent_indices(chunk_offsets)
        first_word_indices = (
            (tokens.bounds - shingle_offsets)[text_indices]
            + start
            + np.arange(len(text_indices))
        )
        word_offsets = ragged.sizes_to_offsets(shingle_widths[text_indices])
        shingles = tokens.values.take(
            np.repeat(first_word_indices, shingle_widths[text_indices])
            + ragged.local_indices(word_offsets)
        )
        hashes = words.hash_strings(
            pc.binary_join(ragged.to_list_array(shingles, word_offsets), " ")
        )
        for bit in range(BITS):
            bit_counts[:, bit] += ragged.segment_sums(
                (hashes.view(np.int64) >> bit) & 1, chunk_offsets
            )
    majority_bits = 2 * bit_counts > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
