"""Strict parsing of raw archive strings into the declared field types."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, StringType

# Spark's casts are lenient: they trim whitespace and accept '2015' as a date. These patterns enforce the archive format.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a string, integer or date. Return null if it is empty, malformed or overflows the type."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    pattern = DATE_PATTERN if isinstance(data_type, DateType) else INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))
