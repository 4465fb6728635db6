"""Materialized marts that are updated incrementally instead of being fully recomputed."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trialhouse.operators.history import observations_from_snapshot
from trialhouse.operators.keys import REPLACED_COLUMN
from trialhouse.operators.marts import MARTS, Mart
from trialhouse.operators.staging import stage_columns
from trialhouse.plans.concurrency import run_concurrently
from trialhouse.schemas import KEY_COLUMN, LOAD_ORDER_COLUMNS, LOAD_ORDER_SCHEMA
from trialhouse.sources.tables import KeyedTable, VersionedTable

_MART_INPUT_COLUMNS = ("condition", "overall_status", "start_date", "location_country")
REQUIRED_COLUMNS = (KEY_COLUMN, *_MART_INPUT_COLUMNS, *LOAD_ORDER_COLUMNS)


class IncrementalMarts:
    """Mart tables plus a state table holding each trial's current mart inputs.

    Incoming rows are compared only with stored trials in the same buckets. A row that updates a
    trial is stored together with the previous values, so a mart can add the new contribution and
    subtract the old one. Each mart tracks the last state version it processed, which makes a
    refresh idempotent and safe to interrupt at any point.
    """

    def __init__(
        self, spark: SparkSession, path: str, mart_names: Iterable[str] = tuple(MARTS)
    ):
        self.spark = spark
        input_schema = ", ".join(f"{name} string" for name in _MART_INPUT_COLUMNS)
        schema = f"{KEY_COLUMN} string, {input_schema}, {LOAD_ORDER_SCHEMA}, {REPLACED_COLUMN} struct<{input_schema}>"
        self.trials = KeyedTable(
            spark, f"{path}/counted_trials", schema, [KEY_COLUMN], bucket_by=KEY_COLUMN
        )
        self.marts = {
            name: VersionedTable(spark, f"{path}/{name}", MARTS[name].schema)
            for name in mart_names
        }
        self.trials.followers = [mart.folder.path for mart in self.marts.values()]

    def create_if_absent(self, trials: DataFrame | None = None) -> None:
        """Initialize the tables from ``trials`` if they do not exist."""
        self.trials.create_if_absent(
            None if trials is None else observations_from_snapshot(trials)
        )
        self._catch_up()

    def refresh(self, load_rows: DataFrame) -> None:
        """Upsert loaded rows and update the marts. Out-of-order and duplicate rows are safe."""
        keyed_rows = load_rows.select(*REQUIRED_COLUMNS).dropna(subset=KEY_COLUMN)
        self.trials.upsert_newer(keyed_rows, LOAD_ORDER_COLUMNS)
        self._catch_up()

    def read(self) -> dict[str, DataFrame]:
        """Return the current contents of each mart, keyed by name."""
        return {name: table.read() for name, table in self.marts.items()}

    def _catch_up(self) -> None:
        run_concurrently(
            self.spark, *(partial(self._catch_up_mart, name) for name in self.marts)
        )

    def _catch_up_mart(self, name: str) -> None:
        mart, table = MARTS[name], self.marts[name]
        latest_version = self.trials.head().number
        processed_version = table.head().progress
        if processed_version < 0:
            table.replace(
                mart.compute(stage_columns(self.trials.read(latest_version))),
                latest_version,
            )
        elif processed_version < latest_version:
            changes = self.trials.appended_since(processed_version)
            table.replace(_apply_changes(mart, table.read(), changes), latest_version)


def _apply_changes(mart: Mart, aggregates: DataFrame, changes: DataFrame) -> DataFrame:
    additions = changes.selectExpr(*_MART_INPUT_COLUMNS, "1 AS weight")
    retractions = changes.where(col(REPLACED_COLUMN).isNotNull()).selectExpr(
        f"{REPLACED_COLUMN}.*", "-1 AS weight"
    )
    deltas = mart.compute(
        stage_columns(additions.unionByName(retractions)), weight="weight"
    )
    total = F.sum(mart.measure).alias(mart.measure)
    updated = aggregates.unionByName(deltas).groupBy(*mart.dimensions).agg(total)
    return updated.where(col(mart.measure) != 0)
