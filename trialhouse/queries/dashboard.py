"""Dashboard queries for typical filters, evaluated as of a fixed date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from trialhouse.operators import dashboard, filters, marts, saved_filters
from trialhouse.operators.balance import repartition_if_needed
from trialhouse.operators.cube import CUBE_SCHEMA, build_cube
from trialhouse.operators.staging import stage_trials
from trialhouse.plans.dashboard import (
    LISTING_SCHEMA,
    export_filter_listings,
    build_dashboard,
    write_filter_panels,
)
from trialhouse.scratch import new_scratch_path
from trialhouse.sources.csv_files import export_csv, read_csv
from trialhouse.sources.inputs import read_input
from trialhouse.sources.tables import VersionedTable

# As of this date, the default window runs from 2022-01-01 to 2025-01-01.
TODAY = date(2025, 1, 15)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default dashboard view: three facets, four charts and the listing."""
    return build_dashboard(_read_trials(spark, data_dir), TODAY).stacked()


def status_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status facet values in code point order."""
    return dashboard.status_facet(_read_trials(spark, data_dir)).orderBy("s")


def study_type_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study type facet values in code point order."""
    return dashboard.study_type_facet(_read_trials(spark, data_dir)).orderBy("t")


def country_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 country facet values, most frequent first."""
    return dashboard.country_facet(_read_trials(spark, data_dir))


def filter_start_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials that start within the default window."""
    return _read_filtered_trials(spark, data_dir)


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recruiting and not-yet-recruiting trials, regardless of start date."""
    return filters.filter_status(
        _read_trials(spark, data_dir), ["recruiting", "not_yet_recruiting"]
    )


def filter_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trials of observational or unknown study type, regardless of start date."""
    return filters.filter_study_type(
        _read_trials(spark, data_dir), ["OBSERVATIONAL", "Unknown"]
    )


def filter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trials with a site in Portugal or Spain, regardless of start date."""
    return filters.filter_countries(
        _read_trials(spark, data_dir), ["Portugal", "Spain"]
    )


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trials matching a search with ``_`` and ``%`` wildcards, regardless of start date."""
    return filters.search_text(_read_trials(spark, data_dir), "Phase _%lung")


def filter_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials matching a filter with all five criteria set."""
    return _read_filtered_trials(
        spark,
        data_dir,
        start_month=date(2022, 1, 10),
        end_month=date(2025, 1, 15),
        statuses=["recruiting", "completed"],
        study_types=["INTERVENTIONAL", "Unknown"],
        countries=["Portugal", "Spain", "Korea"],
        search_text=" Breast ",
    )


def filtered_starts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count immunotherapy trial starts per month in the default window."""
    return _count_monthly_starts(spark, data_dir, "immunotherapy").orderBy("month")


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return melanoma trial start counts for the last 24 non-empty months in the default window."""
    return dashboard.trailing_months(_count_monthly_starts(spark, data_dir, "melanoma"))


def filtered_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window's interventional and untyped trials per status, largest count first."""
    filtered_trials = _read_filtered_trials(
        spark, data_dir, study_types=["INTERVENTIONAL", "Unknown"]
    )
    return marts.cast_counts_to_int(marts.status_counts(filtered_trials)).orderBy(
        desc("n"), "overall_status"
    )


def filtered_status_starts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial starts per month in the default window for each of three statuses."""
    filtered_trials = _read_filtered_trials(
        spark, data_dir, statuses=["recruiting", "completed", "unknown"]
    )
    counts = marts.status_starts_monthly(stage_trials(filtered_trials))
    return marts.cast_counts_to_int(counts).orderBy("month", "overall_status")


def status_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly trial starts in the default window into five status columns."""
    statuses = [
        "active_not_recruiting",
        "completed",
        "recruiting",
        "terminated",
        "unknown",
    ]
    staged_trials = stage_trials(
        _read_filtered_trials(spark, data_dir, statuses=statuses)
    )
    return dashboard.status_month_pivot(
        marts.status_starts_monthly(staged_trials), statuses
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries for trials in the default window with a site in Portugal or Korea."""
    filtered_trials = _read_filtered_trials(
        spark, data_dir, countries=["Portugal", "Korea"]
    )
    return marts.cast_counts_to_int(dashboard.top_countries(filtered_trials))


def recent_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently started trials in the default window."""
    return dashboard.recent_trials(_read_filtered_trials(spark, data_dir))


def listing_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listing for a "cancer" search as one CSV file, and read it back."""
    listing = dashboard.recent_trials(
        _read_filtered_trials(spark, data_dir, search_text="cancer")
    )
    path = export_csv(listing, new_scratch_path(spark, "listing"))
    return read_csv(spark, path, LISTING_SCHEMA) if path else listing.limit(0)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of trial counts by month, status, study type and country, and read it back."""
    cube = VersionedTable(spark, new_scratch_path(spark, "cube"), CUBE_SCHEMA)
    cube.replace(build_cube(stage_trials(_read_trials(spark, data_dir))))
    return cube.read()


def saved_filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each saved filter and matching trial."""
    return saved_filters.match_saved_filters(*_read_trials_and_filters(spark, data_dir))


def saved_filter_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four chart panels for every saved filter, and read them back."""
    path = new_scratch_path(spark, "panels")
    return write_filter_panels(*_read_trials_and_filters(spark, data_dir), path).read()


def saved_filter_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved filter's listing as a separate CSV file, and read them all back."""
    path = new_scratch_path(spark, "exports")
    return export_filter_listings(
        *_read_trials_and_filters(spark, data_dir), path
    ).read()


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trials that each saved search matches by title and by condition."""
    return saved_filters.search_hit_counts(*_read_trials_and_filters(spark, data_dir))


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trials")


def _read_trials_and_filters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_if_needed(_read_trials(spark, data_dir)), read_input(
        spark, data_dir, "filter_states"
    )


def _read_filtered_trials(spark: SparkSession, data_dir: str, **choices) -> DataFrame:
    return filters.filter_trials(
        _read_trials(spark, data_dir), filters.TrialFilter(**choices), TODAY
    )


def _count_monthly_starts(spark: SparkSession, data_dir: str, search: str) -> DataFrame:
    filtered_trials = _read_filtered_trials(spark, data_dir, search_text=search)
    return marts.cast_counts_to_int(
        marts.count_monthly_starts(stage_trials(filtered_trials))
    )
