"""Parsers for ``star_rating``, which is stored as an unvalidated string in the lake."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

INVALID_RATING = -1
NEUTRAL_RATING = 3

NEGATIVE, NEUTRAL, POSITIVE = LABELS = (0, 1, 2)


def parse_int_rating(column: str = "star_rating") -> Column:
    """Parse a digits-only rating as an integer. Null stays null, and any other value becomes -1."""
    raw_rating = col(column)
    parsed_rating = when(raw_rating.rlike(r"^[0-9]+\z"), raw_rating.try_cast("int"))
    return when(raw_rating.isNotNull(), coalesce(parsed_rating, lit(INVALID_RATING)))


def parse_numeric_rating(column: str = "star_rating") -> Column:
    """Parse the rating as a double for aggregation; null unless it is a plain decimal, optionally space-padded."""
    raw_rating = col(column)
    return when(
        raw_rating.rlike(r"^ *-?[0-9]+([.][0-9]+)? *\z"), raw_rating.try_cast("double")
    )


def sentiment_label(column: str = "star_rating") -> Column:
    """Map exactly '1' or '2' to negative, '3' to neutral, '4' or '5' to positive, and anything else to null."""
    rating = col(column)
    return (
        when(rating.isin("4", "5"), POSITIVE)
        .when(rating.isin("1", "2"), NEGATIVE)
        .when(rating == "3", NEUTRAL)
    )
