"""Backfills of the streaming jobs from the stored logs.

Each backfill replays its log in two batches, stopping and restarting the stream between them.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators.marts import cast_counts_to_int
from trialhouse.scratch import new_scratch_path
from trialhouse.sources.inputs import input_path, read_input
from trialhouse.streaming.alerts import FilterAlerts
from trialhouse.streaming.job import StreamJob
from trialhouse.streaming.pages import PageIngest
from trialhouse.streaming.status_feed import StatusFeed
from trialhouse.streaming.trials import StatusMonthMart, TrialUpsert
from trialhouse.streaming.volume import LoadVolume

STOP_AT = datetime(2025, 2, 15, tzinfo=UTC)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as they arrive and return the resulting snapshot."""
    job = PageIngest(
        spark, new_scratch_path(spark, "page-ingest"), input_path(data_dir, "load_runs")
    )
    return _backfill(job, data_dir, "study_pages")


def stream_upsert_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows as they arrive and return the resulting trials table."""
    trials = read_input(spark, data_dir, "trials")
    return _backfill(
        TrialUpsert(spark, new_scratch_path(spark, "trial-upsert"), trials), data_dir
    )


def stream_status_month_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial starts per month and status, updating incrementally as rows arrive."""
    trials = read_input(spark, data_dir, "trials")
    mart = _backfill(
        StatusMonthMart(spark, new_scratch_path(spark, "status-mart"), trials), data_dir
    )
    return cast_counts_to_int(mart)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recruitment status change feed, corrected for late-arriving rows."""
    return _backfill(
        StatusFeed(spark, new_scratch_path(spark, "status-feed")), data_dir
    )


def stream_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, loads, null keys and late-arriving rows per hour."""
    return _backfill(
        LoadVolume(spark, new_scratch_path(spark, "load-volume")), data_dir
    )


def stream_filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each trial first matched each saved filter."""
    job = FilterAlerts(
        spark, new_scratch_path(spark, "alerts"), input_path(data_dir, "filter_states")
    )
    return _backfill(job, data_dir)


def _backfill(
    job: StreamJob, data_dir: str, source_table: str = "load_rows"
) -> DataFrame:
    return job.backfill(
        read_input(job.spark, data_dir, source_table), f"{job.path}/landing", [STOP_AT]
    )
