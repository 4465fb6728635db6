"""The staging model as a table partitioned by start year, so date-range reads prune partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode

from trialhouse.operators.balance import is_small
from trialhouse.operators.filters import filter_start_window
from trialhouse.operators.history import (
    observations_from_loads,
    observations_from_snapshot,
)
from trialhouse.operators.keys import (
    REPLACED_COLUMN,
    latest_per_key,
    select_newer_rows,
    upsert_by_key,
)
from trialhouse.operators.staging import stage_columns
from trialhouse.schemas import (
    KEY_COLUMN,
    LOAD_ORDER_COLUMNS,
    LOAD_ORDER_SCHEMA,
    STAGED_SCHEMA,
    STUDY_COLUMNS,
)
from trialhouse.scratch import cached
from trialhouse.sources.tables import VersionedTable

YEAR_COLUMN = "start_year"


class YearPartitionedStagingTable:
    """The latest staged row for each trial. Trials with a null start date have their own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            f"{STAGED_SCHEMA}, {LOAD_ORDER_SCHEMA}, {YEAR_COLUMN} int",
            YEAR_COLUMN,
        )

    def create_if_absent(self, trials: DataFrame) -> None:
        """Create the table from the staged ``trials`` if it does not exist."""
        self.table.create_if_absent(
            _repartition_by_year(_stage_with_year(observations_from_snapshot(trials)))
        )

    def refresh(self, load_rows: DataFrame) -> list[int | None]:
        """Upsert loaded rows, rewrite the affected partitions (old and new) and return their years."""
        existing = self.table.read()
        latest_rows = _stage_with_year(
            latest_per_key(
                observations_from_loads(load_rows), [KEY_COLUMN], LOAD_ORDER_COLUMNS
            )
        )
        with cached(latest_rows) as incoming:
            newer_rows = select_newer_rows(
                existing.join(incoming, KEY_COLUMN, "left_semi"),
                incoming,
                [KEY_COLUMN],
                LOAD_ORDER_COLUMNS,
            )
            with cached(
                newer_rows.withColumn(
                    REPLACED_COLUMN, col(REPLACED_COLUMN)[YEAR_COLUMN]
                )
            ) as changes:
                # Safe to collect: there are at most 10,000 values (years 1 to 9999, plus null).
                affected_years = changes.select(
                    explode(array(YEAR_COLUMN, REPLACED_COLUMN))
                ).distinct()
                years = [row[0] for row in affected_years.collect()]
                if years:
                    self._rewrite(existing, changes, years)
        return years

    def read(self) -> DataFrame:
        """Return all staged trials with their ``start_year``."""
        return self.table.read().select(*STUDY_COLUMNS, YEAR_COLUMN)

    def read_window(self, first_day: date, last_day: date) -> DataFrame:
        """Return the trials that start in a date range, scanning only the matching year partitions."""
        trials_in_years = self.read().where(
            col(YEAR_COLUMN).between(first_day.year, last_day.year)
        )
        return filter_start_window(trials_in_years, first_day, last_day)

    def _rewrite(
        self, existing: DataFrame, changes: DataFrame, years: list[int | None]
    ) -> None:
        partition_filter = col(YEAR_COLUMN).isin(
            [year for year in years if year is not None]
        )
        if None in years:
            partition_filter |= col(YEAR_COLUMN).isNull()
        partition_rows = existing.where(partition_filter)
        changed_keys = changes.select(KEY_COLUMN)
        if is_small(changed_keys):
            # Broadcast the keys so unchanged rows are copied without a shuffle and stay grouped by year.
            unchanged_rows = partition_rows.join(
                broadcast(changed_keys), KEY_COLUMN, "left_anti"
            )
            merged = unchanged_rows.unionByName(
                _repartition_by_year(changes.drop(REPLACED_COLUMN))
            )
        else:
            merged = _repartition_by_year(
                upsert_by_key(partition_rows, changes, [KEY_COLUMN])
            )
        self.table.replace_partitions(merged, years)


def _stage_with_year(df: DataFrame) -> DataFrame:
    return stage_columns(df).withColumn(YEAR_COLUMN, F.year("start_date"))


def _repartition_by_year(df: DataFrame) -> DataFrame:
    """Rebalance by year so that small years produce few files and large years span many tasks."""
    return df.hint("rebalance", YEAR_COLUMN)
