"""Queries on the change history of trials across loads."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators import history
from trialhouse.scratch import new_scratch_path
from trialhouse.sources.inputs import read_input
from trialhouse.sources.tables import VersionedTable

PAST_MOMENT = datetime(2025, 2, 15, 12, tzinfo=UTC)
QUARTER = (date(2025, 1, 1), date(2025, 3, 31))


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trial's versions with their validity intervals (SCD Type 2), and read them back."""
    history_table = VersionedTable(
        spark, new_scratch_path(spark, "history"), history.HISTORY_SCHEMA
    )
    history_table.replace(
        history.trial_history(*_read_trials_and_load_rows(spark, data_dir))
    )
    return history_table.read()


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time snapshot as of 2025-02-15 12:00 UTC."""
    return history.snapshot_as_of(
        *_read_trials_and_load_rows(spark, data_dir), PAST_MOMENT
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the loads made to the stored snapshot."""
    return history.snapshot_diff(*_read_trials_and_load_rows(spark, data_dir))


def load_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and null-key rows in each load."""
    return history.count_load_changes(*_read_trials_and_load_rows(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded rows that overwrite a trial with stale data."""
    return history.find_stale_overwrites(*_read_trials_and_load_rows(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between recruitment statuses."""
    return history.status_transitions(*_read_trials_and_load_rows(spark, data_dir))


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed time that trials spent in each recruitment status before a transition."""
    return history.status_durations(*_read_trials_and_load_rows(spark, data_dir))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day status distribution for each day of Q1 2025."""
    return history.daily_status_counts(
        *_read_trials_and_load_rows(spark, data_dir), *QUARTER
    )


def vanished_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials that have dropped out of a search's results but remain in the table."""
    load_rows, runs = (
        read_input(spark, data_dir, name) for name in ("load_rows", "load_runs")
    )
    return history.find_dropped_trials(load_rows, runs)


def _read_trials_and_load_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "trials"), read_input(
        spark, data_dir, "load_rows"
    )
