"""Production configuration shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from reviewlake.llm import bpe, tables
from reviewlake.llm.bpe_vocabulary import Vocabulary
from reviewlake.llm.language import LanguageModel
from reviewlake.llm.mixing import SourceMix, mix_sources
from reviewlake.llm.quality import QualityModel
from reviewlake.llm.toxicity import ToxicityModel
from reviewlake.llm.training import held_out
from reviewlake.llm.training_order import ShardLayout, ShardedDataset, write_shards
from reviewlake.operators.numbering import add_row_numbers

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"

# (number of folds, held-out fold) for each model.
LANGUAGE_FOLD = (3, 1)
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (5, 0)

# Source weights (assigned round-robin), the mix size relative to the corpus, and the maximum epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the end-of-word BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_language_model(documents: DataFrame) -> LanguageModel:
    return LanguageModel.fit(documents.filter(~held_out(*LANGUAGE_FOLD)))


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model with ``n_chars`` as its only metadata; source or language would bias it by origin."""
    return QualityModel.fit(
        documents,
        _load_training_labels(documents, data_dir, "quality", QUALITY_FOLD),
        ["n_chars"],
    )


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        documents, _load_training_labels(documents, data_dir, "toxic", TOXICITY_FOLD)
    )


def build_source_mix(documents: DataFrame) -> SourceMix:
    """Build the source mix, assigning ``SOURCE_WEIGHTS`` round-robin to the sources sorted by name, nulls last."""
    sources_df = add_row_numbers(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    ).rows
    weight = lit(list(SOURCE_WEIGHTS))[(col("place") % len(SOURCE_WEIGHTS)).cast("int")]
    return mix_sources(
        documents,
        sources_df.select("source", weight.alias("weight")),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def write_training_shards(
    documents: DataFrame, folder: str, **layout_options: int | str
) -> ShardedDataset:
    """Write training shards, tokenising ``text`` if that column exists and using ``token_ids`` otherwise.

    ``layout_options`` are passed to ``ShardLayout``.
    """
    vocab = vocabulary()
    layout = ShardLayout(vocab.special_ids[END_OF_TEXT], **layout_options)
    if "text" in documents.columns:
        documents = bpe.encode(
            documents.select("doc_id", "text"), vocab, layout.token_bytes
        )
    return write_shards(documents, folder, layout)


def _load_training_labels(
    documents: DataFrame, data_dir: str, label_column: str, fold: tuple[int, int]
) -> DataFrame:
    labels_df = tables.labels(documents.sparkSession, data_dir)
    return labels_df.filter(~held_out(*fold)).select(
        "doc_id", col(label_column).alias("label")
    )
