"""Flatten nested study documents into the eight string columns.

Each step reads the ``study`` column from :func:`trialhouse.operators.pages.explode_studies` and
adds columns. No step shuffles or drops rows, and a path that is missing at any level yields null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    sort_array,
    substring,
    to_json,
    transform,
    when,
)

from trialhouse.functions.documents import variant_string_or_null
from trialhouse.functions.lists import (
    CONDITION_DELIMITER,
    COUNTRY_DELIMITER,
    MAX_CONDITION_LENGTH,
)
from trialhouse.functions.text import empty_as_null, strip
from trialhouse.operators.pages import (
    explode_studies,
    parse_pages,
    filter_within_page_limit,
)
from trialhouse.schemas import KEY_COLUMN, STUDY_COLUMNS

# Non-array JSON values that are treated as an empty list of conditions.
_EMPTY_CONDITION_VALUES = ("{}", "false", "0", "0.0", "-0.0")


def extract_fields(studies: DataFrame) -> DataFrame:
    """Add the key, title, status and study type as untrimmed strings."""
    return studies.withColumns(
        {
            KEY_COLUMN: _protocol_field("identificationModule.nctId"),
            "brief_title": _protocol_field("identificationModule.briefTitle"),
            "overall_status": _protocol_field("statusModule.overallStatus"),
            "study_type": _protocol_field("designModule.studyType"),
        }
    )


def extract_date_text(studies: DataFrame) -> DataFrame:
    """Add the unparsed start and last update dates. Non-string JSON values become null.

    Despite its name, ``last_update_post_date`` holds the date the update was submitted.
    """
    return studies.withColumns(
        {
            "start_date": variant_string_or_null(
                _protocol_field("statusModule.startDateStruct.date")
            ),
            "last_update_post_date": variant_string_or_null(
                _protocol_field("statusModule.lastUpdateSubmitDate")
            ),
        }
    )


def join_conditions(studies: DataFrame) -> DataFrame:
    """Add ``condition``: the non-empty items concatenated in order and truncated to the maximum length.

    A non-array value is treated as a single-element list.
    """
    raw_conditions = _protocol_field("conditionsModule.conditions")
    single_item = when(
        ~to_json(raw_conditions).isin(*_EMPTY_CONDITION_VALUES),
        raw_conditions.try_cast("string"),
    )
    items = coalesce(raw_conditions.try_cast("array<string>"), array(single_item))
    joined = array_join(array_remove(items, ""), CONDITION_DELIMITER)
    return studies.withColumn("condition", substring(joined, 1, MAX_CONDITION_LENGTH))


def join_countries(studies: DataFrame) -> DataFrame:
    """Add ``location_country``: the site countries, trimmed, deduplicated and sorted by code point."""
    country_names = transform(
        _protocol_field("contactsLocationsModule.locations.country"), strip
    )
    countries = sort_array(array_distinct(array_remove(country_names, "")))
    return studies.withColumn(
        "location_country", array_join(countries, COUNTRY_DELIMITER)
    )


def blank_to_null(rows: DataFrame, columns: Sequence[str] = STUDY_COLUMNS) -> DataFrame:
    """Convert empty strings to null, so that reports have a single representation of missing values."""
    return rows.withColumns({name: empty_as_null(name) for name in columns})


def flatten_studies(studies: DataFrame) -> DataFrame:
    """Replace the nested ``study`` column with the eight study columns."""
    passthrough_columns = [name for name in studies.columns if name != "study"]
    return (
        studies.transform(extract_fields)
        .transform(extract_date_text)
        .transform(join_conditions)
        .transform(join_countries)
        .transform(blank_to_null)
        .select(*passthrough_columns, *STUDY_COLUMNS)
    )


def flatten_pages(
    pages: DataFrame, runs: DataFrame, keep_empty_pages: bool = False
) -> DataFrame:
    """Flatten the studies within each run's page limit, deduplicating pages that were stored twice.

    Page bodies are parsed before the shuffle, so only the much smaller flattened rows are shuffled.
    """
    flattened = flatten_studies(explode_studies(parse_pages(pages), keep_empty_pages))
    return filter_within_page_limit(flattened, runs).distinct()


def _protocol_field(path: str) -> Column:
    return col(f"study.protocolSection.{path}")
