"""Data quality checks and audits for raw loads and stored trials."""

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators import audits, quality
from trialhouse.operators.balance import repartition_if_needed
from trialhouse.schemas import KEY_COLUMN, STUDY_COLUMNS
from trialhouse.sources.inputs import read_input


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each study column of the load log."""
    load_rows = read_input(spark, data_dir, "load_rows")
    return quality.check_not_null(load_rows, STUDY_COLUMNS).select(
        "column_name", "failures"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the load log."""
    return quality.check_unique(read_input(spark, data_dir, "load_rows"), KEY_COLUMN)


def check_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate keys that cause loads to be rejected."""
    return quality.check_batch_keys(read_input(spark, data_dir, "load_rows"))


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whitespace-padded or lowercase keys, which would create duplicate trials."""
    return audits.key_spelling_audit(read_input(spark, data_dir, "load_rows"))


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored dates that cannot be parsed and so exclude trials from monthly reports."""
    return audits.date_quality_audit(read_input(spark, data_dir, "trials"))


def month_only_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the undercount in monthly reports caused by month-only start dates."""
    return audits.month_only_starts(read_input(spark, data_dir, "trials")).orderBy(
        "month"
    )


def country_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country names that reports split on commas or semicolons."""
    return audits.country_split_audit(read_input(spark, data_dir, "trials"))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated fetch for completeness."""
    return audits.page_chain_audit(
        repartition_if_needed(read_input(spark, data_dir, "study_pages"))
    )


def document_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON types at each path read during flattening, to detect schema drift."""
    return audits.document_shape_audit(
        repartition_if_needed(read_input(spark, data_dir, "study_pages"))
    )
