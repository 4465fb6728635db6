"""Dashboard datasets, computed on demand for one filter or precomputed for all saved filters."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit

from trialhouse.functions.labels import status_label, type_label
from trialhouse.operators import dashboard
from trialhouse.operators.balance import join_lookup
from trialhouse.operators.filters import TrialFilter, filter_trials
from trialhouse.operators.saved_filters import match_saved_filters
from trialhouse.schemas import KEY_COLUMN
from trialhouse.scratch import materialize
from trialhouse.sources.csv_files import CsvTable
from trialhouse.sources.tables import VersionedTable

MAX_INLINE_CHOICES = 1000

LISTING_SCHEMA = ", ".join(f"{name} string" for name in dashboard.LISTING_COLUMNS)
_PANELS_SCHEMA = "filter_id bigint, panel string, month date, label string, n bigint"


@dataclass(frozen=True)
class DashboardView:
    """Dashboard DataFrames for a single snapshot. The charts and listing are evaluated lazily."""

    status_facet: DataFrame
    study_type_facet: DataFrame
    country_facet: DataFrame
    charts: DataFrame
    listing: DataFrame

    def stacked(self) -> DataFrame:
        """Union all panels into one DataFrame with columns ``panel, month, label, n``."""
        list_panels = {
            "status_facet": self.status_facet,
            "study_type_facet": self.study_type_facet,
            "country_facet": self.country_facet,
            "listing": self.listing.select(KEY_COLUMN),
        }
        panels = self.charts
        for name, rows in list_panels.items():
            panel = rows.toDF("label").withColumn("panel", lit(name))
            panels = panels.unionByName(panel, allowMissingColumns=True)
        return panels


def build_dashboard(
    trials: DataFrame, today: date, trial_filter: TrialFilter | None = None
) -> DashboardView:
    """Build the dashboard view for ``trial_filter``.

    Statuses and study types left as None default to all facet values. This differs from applying
    no filter: the facets exclude blank values and, usually, a missing status.
    """
    trial_filter = trial_filter or TrialFilter()
    facets = materialize(dashboard.compute_facets(trials), "facets")

    def get_facet(name: str, *sort_columns: Column) -> DataFrame:
        facet_rows = facets.where(col("facet") == name)
        return (
            facet_rows.orderBy(*sort_columns) if sort_columns else facet_rows
        ).select(col("label").alias(name))

    filtered_trials = filter_trials(trials, trial_filter, today)
    if trial_filter.statuses is None:
        filtered_trials = _filter_by_facet(
            filtered_trials, status_label(), get_facet("s")
        )
    if trial_filter.study_types is None:
        filtered_trials = _filter_by_facet(
            filtered_trials, type_label(), get_facet("t")
        )
    return DashboardView(
        get_facet("s"),
        get_facet("t"),
        get_facet("c", desc("n"), asc("label")),
        dashboard.build_chart_panels(filtered_trials),
        dashboard.recent_trials(filtered_trials),
    )


def write_filter_panels(
    trials: DataFrame, filters: DataFrame, path: str
) -> VersionedTable:
    """Write the chart panels for every saved filter, partitioned by ``filter_id``."""
    chart_columns = ("overall_status", "start_date", "location_country")
    matches = match_saved_filters(trials, filters, chart_columns)
    table = VersionedTable(
        trials.sparkSession, path, _PANELS_SCHEMA, partition_by="filter_id"
    )
    table.replace(
        _repartition_by_filter(dashboard.build_chart_panels(matches, per=["filter_id"]))
    )
    return table


def export_filter_listings(
    trials: DataFrame, filters: DataFrame, path: str
) -> CsvTable:
    """Export each saved filter's listing as one CSV file, overwriting all previous exports."""
    matches = match_saved_filters(trials, filters, dashboard.LISTING_COLUMNS)
    listings = _repartition_by_filter(
        dashboard.recent_trials(matches, per=["filter_id"])
    )
    schema = f"filter_id bigint, {LISTING_SCHEMA}"
    export_table = CsvTable(trials.sparkSession, path, schema, partition_by="filter_id")
    export_table.replace(
        listings.sortWithinPartitions("filter_id", *dashboard.listing_order())
    )
    return export_table


def _repartition_by_filter(rows: DataFrame) -> DataFrame:
    """Colocate each filter's few rows in one task and spread the small-file writes across all cores."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "filter_id"
    )


def _filter_by_facet(
    trials: DataFrame, label: Column, facet_df: DataFrame
) -> DataFrame:
    """Return the trials whose label is in the facet, or all trials if the facet is empty."""
    facet_values = [row[0] for row in facet_df.take(MAX_INLINE_CHOICES + 1)]
    if not facet_values:
        return trials
    if len(facet_values) <= MAX_INLINE_CHOICES:
        return trials.where(label.isin(facet_values))
    labelled_trials = trials.withColumn("choice", label)
    return join_lookup(
        labelled_trials, facet_df.toDF("choice"), "choice", "left_semi"
    ).drop("choice")
