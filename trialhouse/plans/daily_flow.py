"""The daily pipeline: ingest pages, publish the models and run their data tests."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trialhouse.plans.ingest import ALL_DAYS, IngestResult, LoadPeriod, run_daily_ingest
from trialhouse.plans.models import (
    SNAPSHOT_VIEW,
    check_models,
    publish_views,
    assert_tests_passed,
)
from trialhouse.plans.warehouse import Warehouse


class FlowResult(NamedTuple):
    """The ingest result and the published models, keyed by name."""

    ingested: IngestResult
    models: dict[str, DataFrame]


def run_daily_flow(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    period: LoadPeriod = ALL_DAYS,
    initial_trials: DataFrame | None = None,
    database: str | None = None,
) -> FlowResult:
    """Ingest landed pages, publish the models over the new snapshot and test them.

    The views are temporary unless a catalog ``database`` is given. Raises ``ModelTestsFailed`` if
    any declared test fails.
    """
    view_name = f"{database}.{SNAPSHOT_VIEW}" if database else SNAPSHOT_VIEW
    warehouse = Warehouse(spark, warehouse_dir, view_name)
    ingest_result = run_daily_ingest(warehouse, landing_dir, period, initial_trials)
    models = publish_views(spark, view_name, database)
    assert_tests_passed(check_models(models))
    return FlowResult(ingest_result, models)
