"""Helpers for building small test corpora. All texts and languages are synthetic."""

import io
import random
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"
PAGE_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "north": ["ka", "kri", "stv", "ok", "rum", "ys"],
    "south": ["la", "mi", "ñe", "ao", "lu", "é"],
    "east": ["жа", "ни", "ко", "ве", "ст", "ю"],
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key_high key_low copies size start left taken target words fingerprint root label draw score metadata "
    "population block cell copy limit cost slot offset digest cut epochs remainder source_key"
).split()


def generate_text(seed: int, num_words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def count_shuffles(df: DataFrame) -> int:
    """Return the number of shuffle exchanges in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return len(re.findall(r"\bExchange ", plan.getvalue()))


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the four corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, ddl in {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
        "pages": PAGE_SCHEMA,
    }.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
