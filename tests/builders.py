"""Builders for small test datasets. All reviews are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake.functions.ratings import parse_int_rating
from reviewlake.schema import REVIEW_FIELDS, VERSION_SCHEMA
from reviewlake.sources.lake import PartitionGrain, LakeTable
from reviewlake.sources.tables import TABLE_SCHEMAS, table_path

HEADER = "\t".join(REVIEW_FIELDS)


def make_timestamp(hours: float = 0) -> datetime:
    return datetime(2016, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_review(
    review_id: str | None = "R1",
    day: str | None = "2014-03-01",
    hours: float = 0,
    **overrides
) -> dict:
    """Build a valid review version dated ``day``, with ``updated_ts`` set to ``hours`` after 2016-01-01 UTC."""
    return {
        "marketplace": "US",
        "customer_id": 7,
        "review_id": review_id,
        "product_id": "P1",
        "product_parent": 70,
        "product_title": "Lamp",
        "product_category": "PC",
        "star_rating": "4",
        "helpful_votes": 1,
        "total_votes": 2,
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Fine",
        "review_body": "It works well.",
        "review_date": day and date.fromisoformat(day),
        "updated_ts": make_timestamp(hours),
        **overrides,
    }


def to_archive_line(row: Mapping) -> str:
    return "\t".join(
        "" if row[name] is None else str(row[name]) for name in REVIEW_FIELDS
    )


def write_archive_file(
    folder: Path, lines: Iterable[Mapping | str], name: str = "part.tsv"
) -> str:
    """Write reviews or raw lines to a TSV file with a header and return the folder path."""
    folder.mkdir(exist_ok=True)
    output_lines = [
        HEADER,
        *(line if isinstance(line, str) else to_archive_line(line) for line in lines),
    ]
    (folder / name).write_text("\n".join(output_lines) + "\n", encoding="utf-8")
    return str(folder)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: StructType | str = VERSION_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_lake_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows).withColumn("int_star_rating", parse_int_rating())


def make_lake_table(
    spark: SparkSession,
    path: Path,
    rows: Iterable[Mapping],
    grain: PartitionGrain = PartitionGrain.DAY,
) -> LakeTable:
    return LakeTable.create(make_lake_df(spark, rows), str(path), grain)


def write_data_folder(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def list_data_files(folder: Path | str) -> set[str]:
    """List a partitioned table's Parquet files. Spark gives every file a unique name, so a rewrite changes the set."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).glob("*=*/*.parquet")
    }


def _to_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
