"""Daily ingestion job: load landed registry pages and refresh the snapshot.

The job writes five tables in a fixed order: batch, changes, ledger, current, snapshot. The ledger
and the current table each record the last batch they reflect, and the snapshot records the version
of the current table it was built from. An interrupted run can therefore be resumed from table
state alone, so each load is applied exactly once.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull

from trialhouse.functions.dates import utc_midnight
from trialhouse.operators import loads
from trialhouse.operators.balance import join_lookup
from trialhouse.operators.keys import upsert_by_key
from trialhouse.operators.pages import summarize_landed_runs, filter_pages_for_runs
from trialhouse.operators.reconcile import (
    OUTCOME_LOADED,
    compute_ledger_changes,
    compute_trial_changes,
)
from trialhouse.plans.warehouse import Warehouse
from trialhouse.schemas import KEY_COLUMN, LOADED_AT
from trialhouse.scratch import cached, materialize
from trialhouse.sources.inputs import read_input
from trialhouse.sources.landed_files import many_files_per_task, read_response_files


@dataclass(frozen=True)
class LoadPeriod:
    """The UTC date range of loads to ingest (unbounded by default) and the allowed page lateness.

    A load with missing pages is deferred until any page lands at least ``lateness`` after the
    load's timestamp. It is then processed as is, or immediately if ``lateness`` is None. If a page
    arrives later still, the load is revalidated and rolled back if it has become invalid.
    """

    first_day: date | None = None
    last_day: date | None = None
    lateness: timedelta | None = timedelta(days=14)

    def includes_run(self) -> Column:
        """Return a predicate for the ``load_runs`` rows that fall within the period."""
        in_period = lit(True)
        loaded_at = col("loaded_at")
        if self.first_day:
            in_period &= loaded_at >= utc_midnight(self.first_day)
        if self.last_day:
            in_period &= loaded_at < utc_midnight(self.last_day + timedelta(days=1))
        return in_period


ALL_DAYS = LoadPeriod()
# For a landing directory that will receive no more data.
BACKFILL = LoadPeriod(lateness=None)


class IngestResult(NamedTuple):
    """The result of a run: the refreshed snapshot, the ledger rows written and the deferred loads."""

    snapshot: DataFrame
    outcomes: DataFrame
    waiting: DataFrame

    def rejections(self) -> DataFrame:
        """Return the loads rejected by this run, with their rejection reasons."""
        return self.outcomes.where(col("reason").isNotNull()).select(
            "load_id", "reason"
        )


def run_daily_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    period: LoadPeriod = ALL_DAYS,
    initial_trials: DataFrame | None = None,
) -> IngestResult:
    """Apply the loads in ``period`` that are new or have new pages, and rebuild the snapshot.

    ``landing_dir`` contains the input tables ``study_pages`` and ``load_runs``.
    """
    outcomes = upsert_new_loads(warehouse, landing_dir, period, initial_trials)
    return IngestResult(
        warehouse.refresh_snapshot(), outcomes, warehouse.waiting.read()
    )


def upsert_new_loads(
    warehouse: Warehouse,
    landing_dir: str,
    period: LoadPeriod,
    initial_trials: DataFrame | None = None,
) -> DataFrame:
    """Upsert pending loads into the current table and return the ledger rows written."""
    _apply_recorded_changes(warehouse)
    ledger_start_version = warehouse.ledger.head().number
    pages = read_input(warehouse.spark, landing_dir, "study_pages")
    runs = read_input(warehouse.spark, landing_dir, "load_runs")
    stage_loads = partial(_stage_pending_loads, warehouse, pages, runs, period)
    needs_revalidation = warehouse.create_while(stage_loads, initial_trials)
    ready_batch = join_lookup(
        warehouse.batch.read(), warehouse.waiting.read(), "load_id", "left_anti"
    )
    rollback_keys = None
    if needs_revalidation:
        ready_batch, rollback_keys = _with_loads_to_reprocess(
            warehouse, ready_batch, pages, runs
        )
    _merge_batch(warehouse, ready_batch, rollback_keys)
    return warehouse.ledger.appended_since(ledger_start_version)


def ingest_response_files(
    warehouse: Warehouse,
    response_dir: str,
    runs: DataFrame,
    initial_trials: DataFrame | None = None,
) -> IngestResult:
    """Apply the new loads whose saved JSON responses are complete, and rebuild the snapshot.

    A failed request leaves no file, and a file may be partially written. A load is therefore
    deferred indefinitely until every page up to its last has a valid file. Other files are ignored.
    """
    warehouse.create_if_absent(initial_trials)
    _apply_recorded_changes(warehouse)
    ledger_start_version = warehouse.ledger.head().number
    pages = read_response_files(warehouse.spark, response_dir)
    new_runs = runs.join(warehouse.ledger.read(), "load_id", "left_anti")
    with many_files_per_task(warehouse.spark), cached(
        summarize_landed_runs(pages, new_runs)
    ) as pending_runs:
        warehouse.batch.replace(
            loads.batch_from_pages(
                filter_pages_for_runs(pages, pending_runs), pending_runs
            )
        )
        complete_loads = materialize(
            loads.complete_loads(warehouse.batch.read(), pending_runs), "complete-loads"
        )
        warehouse.waiting.replace(
            pending_runs.join(complete_loads, "load_id", "left_anti")
        )
    ready_batch = join_lookup(warehouse.batch.read(), complete_loads, "load_id")
    _merge_batch(
        warehouse, ready_batch.where(col("part_no").between(1, col("last_page")))
    )
    outcomes = warehouse.ledger.appended_since(ledger_start_version)
    return IngestResult(
        warehouse.refresh_snapshot(), outcomes, warehouse.waiting.read()
    )


def _stage_pending_loads(
    warehouse: Warehouse, pages: DataFrame, runs: DataFrame, period: LoadPeriod
) -> bool:
    """Flatten loads with new pages into the batch table; return whether any is already in the ledger."""
    recorded_page_counts = warehouse.ledger.read().selectExpr(
        "load_id", "n_pages AS n_recorded"
    )
    landed_runs = summarize_landed_runs(pages, runs.where(period.includes_run())).join(
        recorded_page_counts, "load_id", "left"
    )
    with cached(
        landed_runs.where(col("n_pages") > zeroifnull("n_recorded"))
    ) as pending_runs:
        warehouse.batch.replace(
            loads.batch_from_pages(
                filter_pages_for_runs(pages, pending_runs), pending_runs
            )
        )
        _defer_incomplete_loads(warehouse, pages, pending_runs, period.lateness)
        return not pending_runs.dropna(subset="n_recorded").isEmpty()


def _defer_incomplete_loads(
    warehouse: Warehouse,
    pages: DataFrame,
    pending_runs: DataFrame,
    lateness: timedelta | None,
) -> None:
    """Write the batch's incomplete loads still within the allowed lateness to the waiting table.

    Lateness is measured against the latest page's landing time rather than the wall clock, so a
    fetcher outage does not cause loads to time out.
    """
    if lateness is None:
        warehouse.waiting.clear()
        return
    latest_landed_at = timestamp_micros(
        lit(pages.agg(F.max(unix_micros("landed_at"))).first()[0])
    )
    recent_runs = pending_runs.where(col("loaded_at") + lateness > latest_landed_at)
    warehouse.waiting.replace(
        loads.loads_missing_pages(warehouse.batch.read(), recent_runs)
    )


def _with_loads_to_reprocess(
    warehouse: Warehouse, batch: DataFrame, pages: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Extend the batch with all applied loads that share a key with a newly invalid applied load.

    Returns the batch and the keys to roll back, or None for the keys if there are none. A rollback
    rescans every landed page, but is rare because incomplete loads wait for late pages.
    """
    applied_loads = warehouse.ledger.read().where(col("outcome") == OUTCOME_LOADED)
    invalidated_loads = loads.rejected_loads(batch).join(
        applied_loads, "load_id", "left_semi"
    )
    rollback_keys = (
        join_lookup(batch, invalidated_loads, "load_id", "left_semi")
        .select(KEY_COLUMN)
        .dropna()
        .distinct()
    )
    rollback_keys = materialize(rollback_keys, "undone-keys")
    if rollback_keys.isEmpty():
        return batch, None
    applied_runs = runs.join(applied_loads, "load_id", "left_semi")
    applied_runs = applied_runs.join(
        batch.select("load_id").distinct(), "load_id", "left_anti"
    )
    applied_rows = materialize(
        loads.batch_from_pages(pages, applied_runs), "applied-loads"
    )
    affected_load_ids = (
        join_lookup(applied_rows, rollback_keys, KEY_COLUMN, "left_semi")
        .select("load_id")
        .distinct()
    )
    replay_rows = join_lookup(
        applied_rows, affected_load_ids, "load_id", "left_semi"
    ).select(*batch.columns)
    return materialize(batch.union(replay_rows), "redone-loads"), rollback_keys


def _merge_batch(
    warehouse: Warehouse, batch: DataFrame, rollback_keys: DataFrame | None = None
) -> None:
    """Validate a batch, record its changes, and then apply them to the current table."""
    if batch.isEmpty():
        return
    with cached(loads.rejected_loads(batch)) as rejected_loads:
        existing_trials = warehouse.current.read_keys(
            batch.select(KEY_COLUMN).distinct()
        )
        warehouse.changes.replace(
            compute_trial_changes(batch, rejected_loads, existing_trials, rollback_keys)
        )
        ledger_rows = compute_ledger_changes(
            batch, rejected_loads, warehouse.changes.read(), warehouse.ledger.read()
        )
        warehouse.ledger.upsert(ledger_rows, progress=warehouse.batch.head().number)
    _apply_recorded_changes(warehouse)


def _apply_recorded_changes(warehouse: Warehouse) -> None:
    """Apply the changes from the ledger's latest batch to the current table, unless already applied."""
    current_table = warehouse.current
    recorded_batch_version = warehouse.ledger.head().progress
    if current_table.head().progress >= recorded_batch_version:
        return
    changes = warehouse.changes.read()
    if changes.where(col(LOADED_AT).isNull()).isEmpty():
        current_table.upsert(changes, recorded_batch_version)
    else:
        remaining_trials = upsert_by_key(
            current_table.read(), changes, [KEY_COLUMN]
        ).dropna(subset=LOADED_AT)
        current_table.replace(remaining_trials, recorded_batch_version)
