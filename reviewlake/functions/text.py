"""Expressions that split review text into words, sentences and tokens. Whitespace always means ASCII whitespace."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

WHITESPACE = " \t\n\x0b\f\r"

# Punctuation that is split off the ends of a word.
PUNCTUATION = ".,;:!?*-()\"'"

# A term contains only ASCII letters, dots and hyphens, and neither starts nor ends with a dot or hyphen.
NON_TERM_PATTERN = "[^a-zA-Z.-]+"
TERM_STRIP_CHARS = ".-"

_PUNCTUATION_PATTERN = f"[{re.escape(PUNCTUATION)}]"
_WORD_CHAR_PATTERN = f"[^{WHITESPACE}{re.escape(PUNCTUATION)}]"
_TOKEN_PATTERN = f"{_WORD_CHAR_PATTERN}++(?:[^{WHITESPACE}]*{_WORD_CHAR_PATTERN})?|{_PUNCTUATION_PATTERN}++"


def pieces(text: Column) -> Column:
    """Split the text on runs of whitespace. Leading or trailing whitespace produces an empty string at that end."""
    return split(text, r"\s+")


def word_count(text: Column) -> Column:
    """Count words as the number of whitespace runs plus one; null for null text.

    Most texts contain only single spaces, and counting those is twice as fast as splitting.
    """
    has_irregular_whitespace = reduce(
        or_, map(text.contains, ["  ", *WHITESPACE.replace(" ", "")])
    )
    space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
    return when(has_irregular_whitespace, array_size(pieces(text))).otherwise(
        space_count + 1
    )


def has_word_count_between(text: Column, min_words: int, max_words: int) -> Column:
    """Check that :func:`word_count` is within bounds (both >= 2). Only texts that could exceed the maximum are split."""
    has_min_words = text.rlike(rf"^(?:\S*+\s++){{{min_words - 1}}}")
    return has_min_words & (
        (octet_length(text) < 2 * max_words - 1) | (word_count(text) <= max_words)
    )


def sentences(text: Column) -> Column:
    """Trim the text and split it on whitespace that follows '.', '!' or '?'; null for blank text."""
    trimmed = btrim(text, lit(WHITESPACE))
    return when(trimmed != "", split(trimmed, r"(?<=[.!?])\s+"))


def tokens(text: Column) -> Column:
    """Tokenise into words and surrounding punctuation runs. Inner punctuation is kept, so "don't" is one token."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def strip_punctuation(word: Column) -> Column:
    return btrim(word, lit(PUNCTUATION))


def normalise_word(word: Column) -> Column:
    """Normalise a word to a lower-case term; empty if it has no ASCII letters."""
    return lower(
        btrim(regexp_replace(word, NON_TERM_PATTERN, ""), lit(TERM_STRIP_CHARS))
    )
