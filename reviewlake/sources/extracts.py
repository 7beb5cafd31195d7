"""CSV extracts that are compatible with other tools and round-trip losslessly through Spark."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Standard CSV: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df`` as CSV with a header. Null is an empty field; an empty string is ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder, mode="overwrite"
    )


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an extract written by :func:`write_csv`."""
    # The reader replaces unquoted empty fields with nullValue, then converts any value equal to nullValue to
    # null. With the default nullValue (the empty string), quoted empty strings would become null as well.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(folder, schema=schema)
