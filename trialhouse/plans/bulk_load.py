"""Bulk loads of already flattened studies. Upserts are last-write-wins, regardless of stored rows."""

from pyspark.sql import DataFrame

from trialhouse.operators import loads
from trialhouse.plans.warehouse import Warehouse
from trialhouse.schemas import KEY_COLUMN
from trialhouse.sources.landed_files import read_csv_files


def load_csv(
    warehouse: Warehouse,
    lines: DataFrame,
    runs: DataFrame,
    initial_trials: DataFrame | None = None,
) -> DataFrame:
    """Parse CSV loads into the batch table, upsert the valid ones and return the rejected loads."""

    def parse_and_validate() -> None:
        warehouse.batch.replace(loads.batch_from_csv(lines, runs))
        _validate_batch(warehouse, warehouse.batch.read())

    warehouse.create_while(parse_and_validate, initial_trials)
    return _merge_batch(warehouse, warehouse.batch.read())


def import_csv_files(
    warehouse: Warehouse,
    folder: str,
    runs: DataFrame,
    initial_trials: DataFrame | None = None,
) -> DataFrame:
    """Upsert a folder's valid CSV files and return the outcome of each record and rejected file."""
    warehouse.create_if_absent(initial_trials)
    existing_keys = warehouse.current.read().select(KEY_COLUMN)
    rejected = load_csv(warehouse, read_csv_files(warehouse.spark, folder), runs)
    return loads.record_outcomes(warehouse.batch.read(), rejected, existing_keys)


def load_flat_rows(
    warehouse: Warehouse, load_rows: DataFrame, initial_trials: DataFrame | None = None
) -> DataFrame:
    """Upsert the valid loads from flattened rows and return the rejected loads."""
    batch = loads.batch_from_rows(load_rows)
    warehouse.create_while(lambda: _validate_batch(warehouse, batch), initial_trials)
    return _merge_batch(warehouse, batch)


def _validate_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    warehouse.rejections.replace(loads.rejected_loads(batch))


def _merge_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    rejected = warehouse.rejections.read()
    warehouse.current.upsert(loads.last_accepted_rows(batch, rejected))
    return rejected
