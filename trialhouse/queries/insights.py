"""Trend, network, approximate and machine learning queries over trials and loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialhouse.learning import early_stop, study_type, topics
from trialhouse.operators import associations, sketches, trends
from trialhouse.scratch import new_scratch_path
from trialhouse.sources.inputs import read_input
from trialhouse.sources.tables import VersionedTable

# Trends cover the years 2022 to 2024.
FIRST_MONTH = date(2022, 1, 1)
MONTHS = 36


def starts_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly starts per country, with a rolling 12-month total and year-over-year growth."""
    return trends.starts_trend_by_country(
        _read_trials(spark, data_dir), FIRST_MONTH, MONTHS
    )


def forecast_monthly_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's monthly starts for 2025 using linear regression on 2022-2024."""
    return trends.forecast_monthly_starts(
        _read_trials(spark, data_dir), FIRST_MONTH, MONTHS
    )


def top_conditions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most studied conditions in each country."""
    return associations.top_conditions_by_country(_read_trials(spark, data_dir))


def country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of countries that co-host trials, with the Jaccard similarity of their trials."""
    return associations.country_pairs(_read_trials(spark, data_dir))


def country_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's weighted PageRank in the graph of co-hosted trials."""
    return associations.country_centrality(_read_trials(spark, data_dir))


def condition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster condition names that frequently co-occur in trials."""
    return associations.cluster_conditions(_read_trials(spark, data_dir))


def approx_trials_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per country and month, then use them to estimate distinct trials loaded."""
    sketch_table = VersionedTable(
        spark, new_scratch_path(spark, "coverage"), sketches.COVERAGE_SCHEMA
    )
    sketch_table.append(
        sketches.build_coverage_sketches(read_input(spark, data_dir, "load_rows"))
    )
    return sketches.estimate_coverage(sketch_table.read())


def approx_update_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of registry record age at fetch time, in days, for each status."""
    return sketches.estimate_update_age_quantiles(
        read_input(spark, data_dir, "load_rows")
    )


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the conditions that account for at least 0.5% of all fetched condition mentions."""
    return sketches.find_frequent_conditions(read_input(spark, data_dir, "load_rows"))


def impute_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a study type for every trial, using trials started in 2024 as the test set."""
    model_dir = new_scratch_path(spark, "study-type-model")
    return study_type.impute_study_type(
        _read_trials(spark, data_dir), model_dir, 2024
    ).suggestions


def predict_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trial's risk of stopping early, training on trials started before 2020."""
    model_dir = new_scratch_path(spark, "early-stop-model")
    return early_stop.predict_early_stop(
        _read_trials(spark, data_dir), model_dir, 2020
    ).risks


def trial_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trial a research topic, labeled with the topic's top terms."""
    return topics.trial_topics(
        _read_trials(spark, data_dir), new_scratch_path(spark, "topic-model")
    )


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trials")
