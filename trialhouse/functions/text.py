"""Whitespace handling, tokenization and LIKE pattern helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
)

# All Unicode whitespace characters; the highest code point is U+3000, the ideographic space.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Terms treated as synonyms of "cancer".
CANCER_SYNONYMS = (
    "cancers",
    "malignancies",
    "malignancy",
    "neoplasm",
    "neoplasms",
    "tumor",
    "tumors",
    "tumour",
    "tumours",
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Return true if the string has a non-whitespace character, or null for null input."""
    return strip(text) != ""


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def lower_or_empty(text: Column | str) -> Column:
    """Lowercase a string, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order; null yields an empty array."""
    return regexp_extract_all(lower_or_empty(text), lit(_WORD_PATTERN), 0)


def to_like_pattern(search_text: Column | str) -> Column:
    """Build a LIKE pattern that matches the user's search text anywhere in a lowercased string.

    ``%`` and ``_`` remain wildcards, and a backslash escapes any following character. Spark rejects
    a backslash before an ordinary character, so those backslashes are removed.
    """
    pattern = concat(lit("%"), lower(strip(search_text)), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[\\%_])|\\(.)", "$1$2")


def longest_string(strings: Column) -> Column:
    """Return the longest string in an array, or an empty string if the array is empty."""
    with_lengths = transform(
        strings, lambda text: struct(length(text), text.alias("text"))
    )
    return coalesce(array_max(with_lengths)["text"], lit(""))


def extract_like_literals(pattern: Column | str) -> Column:
    """Extract the literals between a LIKE pattern's wildcards. Every match contains all of them."""
    literals = regexp_extract_all(pattern, lit(r"(?s)(?:[^\\%_]++|\\.)++"), 0)
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )


def is_substring_pattern(pattern: Column | str) -> Column:
    """Return true if a LIKE pattern is a plain substring match of the form ``%literal%``."""
    return as_column(pattern).rlike(r"(?s)\A%+(?:[^\\%_]++|\\.)*+%+\z")
