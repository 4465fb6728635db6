"""Parse country and condition lists stored as delimited strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    regexp_replace,
    split,
    trim,
)

# Storage format: the list delimiters and the length at which conditions are truncated.
COUNTRY_DELIMITER = "|"
CONDITION_DELIMITER = "; "
MAX_CONDITION_LENGTH = 1000

# Pattern that reports use to split countries, and the case-insensitive "no country" placeholder.
REPORT_SEPARATOR_PATTERN = r"\s*[|,]\s*|;\s*"
COUNTRY_PLACEHOLDER = "none"


def _split_and_trim(text: Column | str, separator: str, delimiter: str) -> Column:
    """Split on the ``separator`` regex, trim spaces and drop empty elements.

    ``delimiter`` is a single character that the regex matches. Normalizing every separator to it
    keeps the expression in codegen and avoids ``split`` compiling the regex for each row.
    The lookahead is only an optimization that lets the regex skip letters faster.
    """
    normalized = trim(regexp_replace(text, rf"(?=\W) *+(?:{separator}) *", delimiter))
    return array_remove(split(normalized, re.escape(delimiter)), "")


def split_raw_countries(countries: Column | str = "location_country") -> Column:
    """Split a country list on the storage delimiter without trimming or filtering."""
    return split(countries, re.escape(COUNTRY_DELIMITER))


def split_countries(
    countries: Column | str = "location_country", whole_names: bool = False
) -> Column:
    """Split a country list for the marts and the dashboard, keeping duplicates.

    Commas and semicolons are also separators, so ``Korea, Republic of`` yields two elements. With
    ``whole_names``, split only on the storage delimiter.
    """
    separator = (
        re.escape(COUNTRY_DELIMITER) if whole_names else REPORT_SEPARATOR_PATTERN
    )
    return _split_and_trim(countries, separator, COUNTRY_DELIMITER)


def is_country(name: Column | str) -> Column:
    """Return true unless the name is the "no country" placeholder."""
    return lower(name) != COUNTRY_PLACEHOLDER


def distinct_countries(countries: Column | str = "location_country") -> Column:
    """Return a trial's distinct full country names, excluding the placeholder."""
    return F.filter(
        array_distinct(split_countries(countries, whole_names=True)), is_country
    )


def distinct_conditions(conditions: Column | str = "condition") -> Column:
    """Return a trial's distinct lowercased conditions."""
    delimiter = CONDITION_DELIMITER.strip()
    return array_distinct(_split_and_trim(lower(conditions), delimiter, delimiter))
