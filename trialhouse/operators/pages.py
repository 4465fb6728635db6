"""Parse landed registry responses and extract their study documents."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    posexplode_outer,
    struct,
    timestamp_micros,
    to_json,
    try_variant_get,
    unix_micros,
    when,
)

from trialhouse.functions.documents import (
    allow_duplicate_json_keys,
    only_integer,
    variant_string_or_null,
    parse_marked,
    parse_json_object,
)
from trialhouse.functions.text import empty_as_null
from trialhouse.operators.balance import (
    broadcast_if_small,
    join_lookup,
    filter_by_keys,
    repartition_if_needed,
)
from trialhouse.schemas import KEY_COLUMN, LOADED_AT, STUDY_DOCUMENT_SCHEMA
from trialhouse.scratch import materialize

PAGE_POSITION = ("load_id", "page_no")
STUDY_POSITION = (*PAGE_POSITION, "study_no")

# Study schemas that retain the full document or discard its contents, respectively.
WHOLE_STUDIES = "variant"
SKIP_STUDIES = "boolean"

_FIRST_ERROR_STATUS = 400
_KEY_PATH = "$.protocolSection.identificationModule.nctId"


class PageScan(NamedTuple):
    """The result of a page scan: extracted study documents and unreadable pages."""

    studies: DataFrame
    unreadable: DataFrame


def parse_pages(
    pages: DataFrame, study_schema: str = STUDY_DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse each page's ``body`` into ``readable``, ``studies``, ``next_token``, ``total_count``.

    A page is readable if the request succeeded and the body is a single valid JSON object.
    Otherwise the other three columns are null. The ``body`` column is dropped.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    successful_body = when(col("http_status") < _FIRST_ERROR_STATUS, col("body"))
    schema = f"struct<studies: array<{study_schema}>, nextPageToken: variant, totalCount: variant>"
    page = col("body")
    return (
        pages.withColumn("body", parse_marked(successful_body))
        .withColumn("body", parse_json_object("body", schema))
        .withColumns(
            {
                "readable": page.isNotNull(),
                "studies": page["studies"],
                "next_token": empty_as_null(
                    variant_string_or_null(page["nextPageToken"])
                ),
                "total_count": only_integer(page["totalCount"]),
            }
        )
        .drop("body")
    )


def explode_studies(
    parsed_pages: DataFrame, keep_empty_pages: bool = False
) -> DataFrame:
    """Explode parsed pages into one row per ``study``, with a 1-based index in ``study_no``.

    With ``keep_empty_pages``, a page without studies yields one row with both columns null. Each
    row also carries the page's ``readable`` flag and ``has_next``, true if it has a next-page token.
    """
    # An inner explode would add a filter on the array, and that filter would parse the body again.
    studies = parsed_pages.select(
        *PAGE_POSITION,
        "http_status",
        "readable",
        col("next_token").isNotNull().alias("has_next"),
        posexplode_outer("studies").alias("study_no", "study"),
    ).withColumn("study_no", col("study_no") + 1)
    return studies if keep_empty_pages else studies.where(col("study_no").isNotNull())


def study_key() -> Column:
    """Extract the NCT ID from a ``study`` parsed with the ``WHOLE_STUDIES`` schema."""
    return empty_as_null(try_variant_get("study", _KEY_PATH, "string")).alias(
        KEY_COLUMN
    )


def summarize_landed_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``n_pages`` and the first and last landing times per run, within its page limit.

    Runs with no such pages are omitted. The ``body`` column is not read.
    """
    landed_micros = unix_micros("landed_at")
    run_columns = ("load_id", "loaded_at", "max_pages")
    page_metadata = pages.select(*PAGE_POSITION, "landed_at")
    eligible = join_lookup(page_metadata, runs.select(*run_columns), "load_id").where(
        _is_within_page_limit(page_limit())
    )
    return eligible.groupBy(*run_columns).agg(
        count_distinct("page_no").alias("n_pages"),
        F.min(landed_micros).alias("first_landed"),
        F.max(landed_micros).alias("last_landed"),
    )


def filter_pages_for_runs(pages: DataFrame, run_summaries: DataFrame) -> DataFrame:
    """Return the pages of the given runs, as summarized by :func:`summarize_landed_runs`.

    Files are written in arrival order, so filtering on the runs' ``landed_at`` range lets the scan
    skip nearly all response bodies from other days.
    """
    bounds = run_summaries.agg(F.min("first_landed"), F.max("last_landed")).first()
    in_time_range = col("landed_at").between(
        *(timestamp_micros(lit(bound)) for bound in bounds)
    )
    return filter_by_keys(
        repartition_if_needed(pages.where(in_time_range)), run_summaries, "load_id"
    )


def page_limit() -> Column:
    """Parse ``max_pages`` as a page limit of at least 1; null unless it contains only digits."""
    raw_limit = col("max_pages")
    limit = when(raw_limit.rlike(r"\A[0-9]+\z"), raw_limit.try_cast("int"))
    return when(limit == 0, 1).otherwise(limit)


def filter_within_page_limit(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows of known loads within the page limit, adding the run timestamp as ``_loaded_at``."""
    loads = runs.select(
        "load_id", col("loaded_at").alias(LOADED_AT), page_limit().alias("cap")
    )
    joined = join_lookup(rows, broadcast_if_small(loads), "load_id")
    return joined.where(_is_within_page_limit(col("cap"))).drop("cap")


def select_eligible_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated pages of known loads that are within their run's page limit.

    Ineligible and duplicate pages are identified from the two key columns alone, so only the
    duplicates go through ``dropDuplicates``.
    """
    page_key = struct(*PAGE_POSITION).alias("place")
    limits = runs.select(
        "load_id", page_limit().alias("cap"), lit(True).alias("is_known")
    )
    page_counts = join_lookup(
        pages.groupBy(*PAGE_POSITION).count(), limits, "load_id", "left"
    )
    is_eligible = (
        col("is_known").isNotNull() & _is_within_page_limit(col("cap"))
    ).alias("counts")
    flagged_keys = page_counts.where(~is_eligible | (col("count") > 1)).select(
        page_key, is_eligible
    )
    flagged_keys = broadcast_if_small(materialize(flagged_keys, "page-exceptions"))
    keyed_pages = pages.withColumn("place", page_key)
    unique_pages = join_lookup(keyed_pages, flagged_keys, "place", "left_anti")
    duplicate_pages = join_lookup(
        keyed_pages, flagged_keys.where("counts"), "place", "left_semi"
    )
    return unique_pages.union(duplicate_pages.dropDuplicates(list(PAGE_POSITION))).drop(
        "place"
    )


def scan_study_pages(pages: DataFrame, runs: DataFrame) -> PageScan:
    """Return the eligible pages' studies as JSON strings with their keys, plus unreadable pages.

    Both outputs come from one materialized result, so each body is parsed only once.
    """
    parsed_pages = parse_pages(select_eligible_pages(pages, runs), WHOLE_STUDIES)
    rows = explode_studies(parsed_pages, keep_empty_pages=True)
    rows = materialize(
        rows.withColumns({KEY_COLUMN: study_key(), "study": to_json("study")}),
        "studies",
    )
    studies = rows.dropna(subset="study_no").select(
        *STUDY_POSITION, KEY_COLUMN, "study"
    )
    return PageScan(studies, _select_page_errors(rows))


def find_unreadable_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return unreadable pages within the page limits, with the error type in ``problem``."""
    page_errors = _select_page_errors(parse_pages(pages, SKIP_STUDIES))
    return filter_within_page_limit(page_errors, runs).drop(LOADED_AT).distinct()


def _is_within_page_limit(limit: Column) -> Column:
    return limit.isNull() | (col("page_no") <= limit)


def _select_page_errors(parsed_pages: DataFrame) -> DataFrame:
    status = col("http_status")
    error_type = (
        when(status.isNull(), "no_response")
        .when(status >= _FIRST_ERROR_STATUS, "http_error")
        .otherwise("invalid_json")
    )
    return parsed_pages.where(~col("readable")).select(
        *PAGE_POSITION, status, error_type.alias("problem")
    )
