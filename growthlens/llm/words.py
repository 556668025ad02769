"""Word tokenization using built-in Spark expressions. Null text is treated as having no words."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    translate,
    when,
)

# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercased text.
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # Fast path: ``lower`` is equivalent on pure ASCII and many times faster than ``translate``.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalized_words(text: Column) -> Column:
    """Return the words in order, ignoring ASCII case, punctuation and whitespace."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(_NORMALIZED_WORD_PATTERN), 0
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(coalesce(text, lit("")), lit(_NON_WHITESPACE_PATTERN)).cast(
        "long"
    )
