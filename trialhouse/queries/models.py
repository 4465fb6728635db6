"""The staging model and marts, exposed as queries, views and materialized tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from trialhouse.operators import marts, staging
from trialhouse.plans.live_marts import IncrementalMarts
from trialhouse.plans.models import (
    SNAPSHOT_VIEW,
    build_models,
    check_models,
    publish_views,
)
from trialhouse.plans.staged_by_year import YearPartitionedStagingTable
from trialhouse.schemas import KEY_COLUMN
from trialhouse.scratch import new_scratch_path
from trialhouse.sources.inputs import read_input

FIRST_REFRESH_AT = datetime(2025, 2, 15, tzinfo=UTC)


def stage_trials(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return all trials with conditions lowercased and both date columns parsed.

    With ``strict``, an invalid date such as 2024-02-30 fails the query instead of becoming null.
    """
    return staging.stage_trials(read_input(spark, data_dir, "trials"), strict)


def filter_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trials that have a start date and whose conditions mention cancer."""
    return marts.filter_condition(stage_trials(spark, data_dir))


def cancer_starts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancer trials started per month, ordered by month."""
    return marts.condition_starts_monthly(stage_trials(spark, data_dir)).orderBy(
        "month"
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per recruitment status, ordered by descending count."""
    counts = marts.status_counts(read_input(spark, data_dir, "trials"))
    return marts.cast_counts_to_int(counts).orderBy(desc("n"), "overall_status")


def starts_by_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials started per month and recruitment status, ordered by month and status."""
    counts = marts.status_starts_monthly(stage_trials(spark, data_dir))
    return marts.cast_counts_to_int(counts).orderBy("month", "overall_status")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each country across trials, ordered by descending count."""
    counts = marts.country_counts(read_input(spark, data_dir, "trials"))
    return marts.cast_counts_to_int(counts).orderBy(desc("n"), "country")


def explode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trial's country list and explode it into one row per token."""
    return marts.explode_countries(read_input(spark, data_dir, "trials")).select(
        KEY_COLUMN, "country"
    )


def models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five models as SQL views and return the union of the four mart views."""
    read_input(spark, data_dir, "trials").createOrReplaceTempView(SNAPSHOT_VIEW)
    return marts.union_marts(publish_views(spark, SNAPSHOT_VIEW))


def models_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine declared data tests on models built from the snapshot and the raw load log."""
    snapshot_results, load_log_results = (
        check_models(build_models(read_input(spark, data_dir, source))).select(
            lit(source).alias("source"), "*"
        )
        for source in ("trials", "load_rows")
    )
    return snapshot_results.unionByName(load_log_results)


def staged_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged trials partitioned by start year, upsert the loads and read the table back."""
    table = YearPartitionedStagingTable(spark, new_scratch_path(spark, "staged"))
    table.create_if_absent(read_input(spark, data_dir, "trials"))
    table.refresh(read_input(spark, data_dir, "load_rows"))
    return table.read()


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the marts and refresh them incrementally in mid-February and at the end of the log.

    Each output row includes ``n_before``, its count before any load was applied.
    """
    incremental_marts = IncrementalMarts(spark, new_scratch_path(spark, "marts"))
    incremental_marts.create_if_absent(read_input(spark, data_dir, "trials"))
    initial_counts = marts.union_marts(incremental_marts.read())
    load_rows = read_input(spark, data_dir, "load_rows")
    incremental_marts.refresh(load_rows.where(col("landed_at") < FIRST_REFRESH_AT))
    incremental_marts.refresh(load_rows.where(col("landed_at") >= FIRST_REFRESH_AT))
    return marts.with_previous_counts(
        marts.union_marts(incremental_marts.read()), initial_counts
    )
