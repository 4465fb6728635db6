"""Queries that evaluate the registry searches feeding the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators import cohorts
from trialhouse.operators.balance import repartition_if_needed
from trialhouse.sources.inputs import read_input


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the loaded rows for cancer studies in Portugal or elsewhere in Europe."""
    country_places = read_input(spark, data_dir, "country_places")
    return cohorts.select_cohort(
        read_input(spark, data_dir, "load_rows"), country_places
    )


def registry_search_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trials matching each saved search; identical searches share result rows."""
    trials = repartition_if_needed(read_input(spark, data_dir, "trials"))
    country_places = read_input(spark, data_dir, "country_places")
    return cohorts.replay_searches(
        _read_saved_searches(spark, data_dir), trials, country_places
    )


def search_result_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored trials matching each saved search."""
    search_results = registry_search_replay(spark, data_dir)
    return cohorts.search_result_sizes(
        _read_saved_searches(spark, data_dir), search_results
    )


def _read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.get_saved_searches(read_input(spark, data_dir, "load_runs"))
