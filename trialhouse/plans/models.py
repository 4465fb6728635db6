"""Build, publish and test the staging model and the four marts."""

from collections.abc import Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trialhouse.functions.dates import FULL_DATE_PATTERN
from trialhouse.functions.labels import UNKNOWN_STATUS
from trialhouse.functions.lists import COUNTRY_PLACEHOLDER, REPORT_SEPARATOR_PATTERN
from trialhouse.operators.marts import DEFAULT_KEYWORD
from trialhouse.operators.quality import run_checks
from trialhouse.schemas import KEY_COLUMN

SNAPSHOT_VIEW = "trials_snapshot"
STAGING_MODEL = "stage_trials"

DECLARED_TESTS = {
    STAGING_MODEL: {"not_null": [KEY_COLUMN], "unique": [KEY_COLUMN]},
    "status_distribution": {"not_null": ["overall_status", "n"]},
    "country_counts": {"not_null": ["country", "n"]},
    "starts_by_status_month": {
        "not_null": ["month", "overall_status", "trials_started"]
    },
}


class ModelTestsFailed(RuntimeError):
    """Raised when at least one declared data test fails."""


def build_models(trials: DataFrame) -> dict[str, DataFrame]:
    """Build the five models, keyed by name, from any DataFrame with the eight study columns.

    They share their SQL with :func:`publish_views`, so testing them covers what SQL users query.
    """
    spark = trials.sparkSession
    prefix = f"unpublished_{uuid4().hex}_"
    trials.createTempView(prefix + SNAPSHOT_VIEW)
    models = _create_views(spark, "TEMPORARY VIEW", prefix, prefix + SNAPSHOT_VIEW)
    for name in reversed([SNAPSHOT_VIEW, *models]):
        spark.catalog.dropTempView(prefix + name)
    return models


def publish_views(
    spark: SparkSession, snapshot_name: str = SNAPSHOT_VIEW, database: str | None = None
) -> dict[str, DataFrame]:
    """Create or replace the five models as views over the table or view ``snapshot_name``.

    A view created from a DataFrame would stay bound to the files it was first read from. These
    views are defined in SQL and reference the snapshot by name, so they reflect each refresh. They
    are temporary unless a ``database`` is given.
    """
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    return _create_views(spark, view_type, prefix, snapshot_name)


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the results of all declared data tests. A failing test does not stop the others."""
    test_results = [
        run_checks(models[name], **tests).select(lit(name).alias("model"), "*")
        for name, tests in DECLARED_TESTS.items()
    ]
    return reduce(DataFrame.unionByName, test_results)


def assert_tests_passed(test_results: DataFrame) -> None:
    """Raise :class:`ModelTestsFailed`, listing every failed test, unless all tests passed."""
    failure_messages = [
        f"{row.test}({row.model}.{row.column_name}): {row.failures} failures"
        for row in test_results.collect()
        if not row.passed
    ]
    if failure_messages:
        raise ModelTestsFailed("; ".join(failure_messages))


def _create_views(
    spark: SparkSession, view_type: str, prefix: str, snapshot_name: str
) -> dict[str, DataFrame]:
    definitions = _view_definitions(snapshot_name, prefix + STAGING_MODEL)
    for name, definition in definitions.items():
        spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{name} AS {definition}")
    return {name: spark.table(prefix + name) for name in definitions}


def _view_definitions(snapshot_name: str, staging_view: str) -> dict[str, str]:
    status_expr = (
        f"lower(coalesce(overall_status, '{UNKNOWN_STATUS}')) AS overall_status"
    )
    month_expr = "trunc(start_date, 'month') AS month"

    def cast_to_date(column: str) -> str:
        is_full_date = f"{column} RLIKE r'{FULL_DATE_PATTERN}' AND NOT startswith({column}, '0000')"
        return f"if({is_full_date}, try_cast({column} AS date), NULL) AS {column}"

    return {
        STAGING_MODEL: f"""
            SELECT nct_id, lower(coalesce(condition, '')) AS condition, brief_title,
                   overall_status, study_type, {cast_to_date("start_date")}, location_country,
                   {cast_to_date("last_update_post_date")}
            FROM {snapshot_name}""",
        "cancer_starts_monthly": f"""
            SELECT {month_expr}, count(*) AS trials_started FROM {staging_view}
            WHERE contains(condition, '{DEFAULT_KEYWORD}') AND start_date IS NOT NULL
            GROUP BY ALL""",
        "status_distribution": f"""
            SELECT {status_expr}, int(count(*)) AS n FROM {staging_view} GROUP BY ALL""",
        "starts_by_status_month": f"""
            SELECT {month_expr}, {status_expr}, int(count(*)) AS trials_started FROM {staging_view}
            WHERE start_date IS NOT NULL
            GROUP BY ALL""",
        "country_counts": f"""
            SELECT trim(piece) AS country, int(count(*)) AS n FROM {staging_view}
            LATERAL VIEW explode(split(location_country, r'{REPORT_SEPARATOR_PATTERN}')) pieces AS piece
            WHERE lower(trim(piece)) NOT IN ('', '{COUNTRY_PLACEHOLDER}')
            GROUP BY ALL""",
    }
