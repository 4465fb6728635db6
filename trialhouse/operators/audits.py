"""Data quality audits for data that the loading and staging rules would silently lose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    upper,
    when,
)

from trialhouse.functions.dates import (
    date_parse_error,
    truncate_to_month,
    parse_iso_date,
)
from trialhouse.functions.documents import json_type
from trialhouse.functions.lists import split_countries
from trialhouse.functions.text import strip
from trialhouse.operators.pages import SKIP_STUDIES, explode_studies, parse_pages
from trialhouse.schemas import DATE_COLUMNS, KEY_COLUMN

# Paths under protocolSection that are read during flattening.
DOCUMENT_PATHS = (
    "identificationModule.nctId",
    "identificationModule.briefTitle",
    "statusModule.overallStatus",
    "statusModule.startDateStruct.date",
    "statusModule.lastUpdateSubmitDate",
    "designModule.studyType",
    "conditionsModule.conditions",
    "contactsLocationsModule.locations",
)
_VARIANT_DOCUMENT_SCHEMA = """struct<protocolSection: struct<
    identificationModule: struct<nctId: variant, briefTitle: variant>,
    statusModule: struct<
        overallStatus: variant,
        startDateStruct: struct<date: variant>,
        lastUpdateSubmitDate: variant>,
    designModule: struct<studyType: variant>,
    conditionsModule: struct<conditions: variant>,
    contactsLocationsModule: struct<locations: variant>>>"""


def date_quality_audit(trials: DataFrame) -> DataFrame:
    """Return every date value that staging cannot parse, with the error type in ``problem``."""
    dates = trials.unpivot(KEY_COLUMN, list(DATE_COLUMNS), "column_name", "date_text")
    audited = dates.withColumn("problem", date_parse_error("date_text"))
    return audited.where(col("problem").isNotNull())


def month_only_starts(trials: DataFrame) -> DataFrame:
    """Count, per month, the start dates that reports include and the month-only dates they miss."""
    full_date = parse_iso_date("start_date")
    first_of_month = parse_iso_date(concat("start_date", lit("-01")))
    date_counts = trials.groupBy("start_date").count()
    months = date_counts.groupBy(
        truncate_to_month(coalesce(full_date, first_of_month)).alias("month")
    ).agg(
        F.sum(when(full_date.isNotNull(), col("count")).otherwise(0)).alias("counted"),
        F.sum(when(full_date.isNull(), col("count")).otherwise(0)).alias("missed"),
    )
    missed_share = col("missed") / (col("counted") + col("missed"))
    return months.dropna(subset="month").withColumn("missed_share", missed_share)


def page_chain_audit(pages: DataFrame) -> DataFrame:
    """Check each load for unreadable pages, broken pagination tokens and a study count mismatch.

    Each page is parsed once and exploded into two rows: one for the page itself, and one with the
    token expected at the next page number. Grouping by page number matches these rows and
    deduplicates repeated pages.
    """
    parsed = parse_pages(pages, SKIP_STUDIES).select(
        "load_id",
        "page_no",
        "page_token",
        "readable",
        "next_token",
        array_size("studies").alias("n_studies"),
        when(col("page_no") == 1, col("total_count")).alias("total_count"),
    )
    exploded = parsed.withColumn("ahead", explode(lit([0, 1]).cast("array<bigint>")))
    is_current_page = col("ahead") == 0
    page_stats = exploded.groupBy("load_id", col("page_no") + col("ahead")).agg(
        F.max(when(~is_current_page, col("next_token"))).alias("expected_token"),
        *(
            F.max(when(is_current_page, col(name))).alias(name)
            for name in ("page_token", "readable", "n_studies", "total_count")
        ),
    )
    expected_token = col("expected_token")
    is_broken_link = expected_token.isNotNull() & ~expected_token.eqNullSafe(
        col("page_token")
    )
    load_stats = page_stats.groupBy("load_id").agg(
        count("readable").alias("n_pages"),
        count_if(~col("readable")).alias("unreadable"),
        count_if(is_broken_link).alias("broken_links"),
        coalesce(F.sum("n_studies"), lit(0)).alias("n_studies"),
        F.max("total_count").alias("total_count"),
    )
    is_intact = (col("unreadable") == 0) & (col("broken_links") == 0)
    count_matches = col("n_studies").eqNullSafe(col("total_count"))
    return load_stats.withColumn("complete", is_intact & count_matches)


def document_shape_audit(pages: DataFrame) -> DataFrame:
    """Count studies by JSON type at each path that is read during flattening.

    Each study is reduced to its eight type names before the shuffle.
    """
    studies = explode_studies(parse_pages(pages, _VARIANT_DOCUMENT_SCHEMA))
    values = array(*(f"study.protocolSection.{path}" for path in DOCUMENT_PATHS))
    study_types = studies.withColumn("study", transform(values, json_type)).distinct()
    types_by_path = map_from_arrays(lit(list(DOCUMENT_PATHS)), "study")
    return (
        study_types.select(explode(types_by_path).alias("path", "json_type"))
        .groupBy("path", "json_type")
        .agg(count("*").alias("n"))
    )


def country_split_audit(trials: DataFrame) -> DataFrame:
    """Return country names that reports split on a delimiter, with their parts and trial counts."""
    names = array_distinct(split_countries(whole_names=True))
    affected = trials.where(col("location_country").rlike("[,;]"))
    counts = (
        affected.select(explode(names).alias("stored_name"))
        .where(col("stored_name").rlike("[,;]"))
        .groupBy("stored_name")
        .agg(count("*").alias("n_trials"))
    )
    pieces = counts.select(
        "*", posexplode(split_countries("stored_name")).alias("at", "piece")
    )
    return pieces.select(
        "stored_name", (col("at") + 1).alias("piece_no"), "piece", "n_trials"
    )


def key_spelling_audit(load_rows: DataFrame) -> DataFrame:
    """Find whitespace-padded or lowercase keys, which an upsert stores as separate trials.

    Returns one row per raw key, with its normalized ``proper_id`` and the number of loads it is in.
    """
    keys = load_rows.select(
        KEY_COLUMN, upper(strip(KEY_COLUMN)).alias("proper_id"), "load_id"
    )
    malformed = keys.where(col(KEY_COLUMN) != col("proper_id"))
    return malformed.groupBy(KEY_COLUMN, "proper_id").agg(
        count_distinct("load_id").alias("n_loads")
    )
