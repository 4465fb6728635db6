"""Streaming ingestion of registry pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from trialhouse.operators.balance import join_lookup, repartition_if_needed
from trialhouse.operators.flatten import flatten_pages
from trialhouse.operators.loads import UNREADABLE
from trialhouse.operators.pages import PAGE_POSITION, STUDY_POSITION
from trialhouse.operators.quality import NULL_KEY
from trialhouse.plans.concurrency import run_concurrently
from trialhouse.schemas import (
    KEY_COLUMN,
    LOAD_RUNS_SCHEMA,
    LOADED_AT,
    STUDY_PAGES_SCHEMA,
    TRIAL_COLUMNS,
    TRIALS_SCHEMA,
)
from trialhouse.scratch import cached, materialize
from trialhouse.sources.landed_files import many_files_per_task, load_response_pages
from trialhouse.sources.tables import KeyedTable, VersionedTable
from trialhouse.streaming.job import StreamJob

_PAGE_STUDIES_SCHEMA = f"load_id bigint, page_no int, study_no int, {TRIALS_SCHEMA}"
_ORDER_COLUMNS = (LOADED_AT, *STUDY_POSITION)


class PageIngest(StreamJob):
    """Upserts pages into a snapshot table as they land, regardless of arrival order.

    Unlike the daily job, it never waits for a complete load, so it never rejects one. Studies with
    a key are appended to ``log``; null-key studies and unreadable pages are quarantined in
    ``set_aside``. Pages whose load run is not registered yet are buffered unparsed in ``pending``
    and retried with every micro-batch. All steps skip data that is already stored, so pages and
    batches can safely be redelivered.
    """

    input_schema = STUDY_PAGES_SCHEMA

    def __init__(self, spark: SparkSession, path: str, runs_path: str):
        super().__init__(spark, path)
        self.runs_path = runs_path
        self.log = VersionedTable(spark, f"{path}/log", _PAGE_STUDIES_SCHEMA)
        self.set_aside = VersionedTable(
            spark, f"{path}/set_aside", f"reason string, {_PAGE_STUDIES_SCHEMA}"
        )
        self.pending = VersionedTable(spark, f"{path}/pending", STUDY_PAGES_SCHEMA)
        self.snapshot = KeyedTable(
            spark, f"{path}/snapshot", _PAGE_STUDIES_SCHEMA, [KEY_COLUMN]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.retry_pending()
        with (
            cached(batch_df.select("load_id").distinct()) as load_ids_df,
            cached(self._runs_of(load_ids_df)) as runs_df,
        ):
            self._fold_in(repartition_if_needed(batch_df), runs_df)
            if not load_ids_df.join(runs_df, "load_id", "left_anti").isEmpty():
                self.pending.append(
                    join_lookup(batch_df, runs_df, "load_id", "left_anti")
                )

    def retry_pending(self) -> None:
        """Ingest the pending pages whose load runs are now registered."""
        if not self.pending.exists():
            return
        pending_df = self.pending.read()
        runs_df = materialize(
            self._runs_of(pending_df.select("load_id").distinct()), "registered-runs"
        )
        if not runs_df.isEmpty():
            self._fold_in(
                join_lookup(pending_df, runs_df, "load_id", "left_semi"), runs_df
            )
            self.pending.replace(
                join_lookup(pending_df, runs_df, "load_id", "left_anti")
            )

    def catch_up(self, landing_dir: str, max_batch_bytes: int | None = None) -> None:
        super().catch_up(landing_dir, max_batch_bytes)
        self.retry_pending()

    def result(self) -> DataFrame:
        return self.snapshot.read().select(*TRIAL_COLUMNS)

    def _runs_of(self, load_ids_df: DataFrame) -> DataFrame:
        """Look up the runs for a small set of load IDs.

        Runs are reloaded on every call because new ones are registered while the job is running.
        """
        runs_df = self.spark.read.schema(LOAD_RUNS_SCHEMA).parquet(self.runs_path)
        return runs_df.select("load_id", "loaded_at", "max_pages").join(
            load_ids_df, "load_id", "left_semi"
        )

    def _fold_in(self, pages_df: DataFrame, runs_df: DataFrame) -> None:
        with cached(
            flatten_pages(pages_df, runs_df, keep_empty_pages=True)
        ) as flattened_df:
            studies_df = flattened_df.where(col(KEY_COLUMN).isNotNull())
            run_concurrently(
                self.spark,
                lambda: _append_new_pages(self.log, studies_df),
                lambda: _append_new_pages(
                    self.set_aside, _get_rejected_rows(flattened_df).hint("rebalance")
                ),
                lambda: self.snapshot.upsert_newer(
                    studies_df, _ORDER_COLUMNS, prune_by=LOADED_AT
                ),
            )


class ResponseIngest(PageIngest):
    """:class:`PageIngest` for a directory of JSON files, which must be written atomically."""

    def read(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return load_response_pages(reader, landing_dir)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        # A streaming query captures the session config at startup, so the override stays in effect.
        with many_files_per_task(self.spark):
            return super().start(landing_dir, trigger_interval, max_batch_bytes)


def _get_rejected_rows(flattened_df: DataFrame) -> DataFrame:
    has_null_key = col(KEY_COLUMN).isNull() & col("study_no").isNotNull()
    reason = when(~col("readable"), UNREADABLE).when(has_null_key, NULL_KEY)
    return flattened_df.withColumn("reason", reason).dropna(subset="reason")


def _append_new_pages(table: VersionedTable, df: DataFrame) -> None:
    """Append rows from pages not yet in the table. The check skips files from older loads."""
    if table.exists():
        earliest_micros = df.agg(F.min(unix_micros(LOADED_AT))).first()[0]
        recent_df = table.read().where(
            col(LOADED_AT) >= timestamp_micros(lit(earliest_micros))
        )
        df = df.join(
            recent_df.select(*PAGE_POSITION).distinct(),
            list(PAGE_POSITION),
            "left_anti",
        )
    table.append(df)
