"""Streaming jobs that incrementally maintain the trials table and a mart derived from it."""

from pyspark.sql import DataFrame, SparkSession

from trialhouse.operators.history import (
    observations_from_loads,
    observations_from_snapshot,
)
from trialhouse.plans.concurrency import run_concurrently
from trialhouse.plans.live_marts import REQUIRED_COLUMNS, IncrementalMarts
from trialhouse.schemas import (
    KEY_COLUMN,
    LOAD_ORDER_COLUMNS,
    LOAD_ORDER_SCHEMA,
    LOAD_ROWS_SCHEMA,
    LOADED_AT,
    STUDY_SCHEMA,
    TRIAL_COLUMNS,
)
from trialhouse.sources.tables import KeyedTable, VersionedTable
from trialhouse.streaming.job import StreamJob

_MART_NAME = "starts_by_status_month"


class TrialUpsert(StreamJob):
    """Upserts the latest row for each trial. A late-arriving row never overwrites a newer one.

    Null-key rows are quarantined in ``set_aside``. A new table is seeded with ``initial_trials``.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_trials: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.set_aside = VersionedTable(spark, f"{path}/set_aside", LOAD_ROWS_SCHEMA)
        self.trials = KeyedTable(
            spark,
            f"{path}/trials",
            f"{STUDY_SCHEMA}, {LOAD_ORDER_SCHEMA}",
            [KEY_COLUMN],
        )
        if initial_trials is not None:
            self.trials.create_if_absent(observations_from_snapshot(initial_trials))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = observations_from_loads(batch_df)
        null_key_df = batch_df.where(batch_df[KEY_COLUMN].isNull())
        run_concurrently(
            self.spark,
            lambda: self.set_aside.append(null_key_df.hint("rebalance"), batch_id),
            lambda: self.trials.upsert_newer(
                valid_df, LOAD_ORDER_COLUMNS, batch_id, prune_by=LOADED_AT
            ),
        )

    def result(self) -> DataFrame:
        return self.trials.read().select(*TRIAL_COLUMNS)


class StatusMonthMart(StreamJob):
    """Maintains trial start counts by month and status as updates move trials between groups."""

    input_columns = REQUIRED_COLUMNS

    def __init__(
        self, spark: SparkSession, path: str, initial_trials: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.marts = IncrementalMarts(spark, path, [_MART_NAME])
        self.marts.create_if_absent(initial_trials)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.marts.refresh(batch_df)

    def result(self) -> DataFrame:
        return self.marts.read()[_MART_NAME]
