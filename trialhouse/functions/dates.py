"""Date string parsing and calendar arithmetic independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    trunc,
    unix_seconds,
    when,
)

from trialhouse.functions.text import as_column

# Patterns for full and partial dates. Unlike $, \z rejects a trailing newline.
FULL_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{2}\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_iso_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a string that is exactly YYYY-MM-DD and a valid date in the years 1 to 9999.

    Anything else returns null; a plain cast would also accept ``2024-03`` and padded dates. With
    ``strict``, a well-formed but invalid date such as ``2024-02-30`` fails the query.
    """
    text = as_column(text)
    parsed_date = when(~text.startswith("0000"), text.try_cast("date"))
    if strict:
        parsed_date = coalesce(
            parsed_date, raise_error(concat(lit("impossible day: "), text))
        )
    return when(text.rlike(FULL_DATE_PATTERN), parsed_date)


def date_parse_error(text: Column | str) -> Column:
    """Return the reason :func:`parse_iso_date` rejects the string, or null if it is valid."""
    text = as_column(text)
    return (
        when(parse_iso_date(text).isNotNull(), None)
        .when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(YEAR_PATTERN), "year_only")
        .when(text.rlike(YEAR_MONTH_PATTERN), "month_only")
        .when(text.rlike(FULL_DATE_PATTERN), "impossible")
        .otherwise("malformed")
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hours(timestamp: Column | str) -> Column:
    """Return the number of whole hours from the Unix epoch to a timestamp."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def months_since(start_month: date, date_col: Column | str) -> Column:
    """Return the number of calendar months from ``start_month`` to the month of ``date_col``."""
    return (
        (F.year(date_col) - start_month.year) * 12
        + F.month(date_col)
        - start_month.month
    )


def shift_month(base_date: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``base_date``."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
