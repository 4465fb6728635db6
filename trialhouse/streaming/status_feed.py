"""A change feed of recruitment statuses that is corrected when late rows arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from trialhouse.functions.dates import to_utc_date
from trialhouse.operators.history import (
    select_status_observations,
    with_previous_status,
)
from trialhouse.operators.keys import latest_per_key
from trialhouse.schemas import (
    KEY_COLUMN,
    LOAD_ORDER_COLUMNS,
    LOAD_ORDER_SCHEMA,
    LOADED_AT,
)
from trialhouse.scratch import cached
from trialhouse.sources.tables import KeyedTable, VersionedTable
from trialhouse.streaming.job import StreamJob

_STATUS_LOG_SCHEMA = (
    f"{KEY_COLUMN} string, {LOAD_ORDER_SCHEMA}, day date, to_status string"
)
_ROW_ID_COLUMNS = ["load_id", "row_no"]


class StatusFeed(StreamJob):
    """Reports each row whose status differs from the previous row for the same trial.

    ``log`` stores every status observation. ``entries`` stores the rows that are, or once were, a
    trial's first observation or a status change, along with the previous status. Each micro-batch
    reprocesses the log only for its own trials, starting from the day of its earliest row, and
    upserts only the entries that changed.
    """

    input_columns = (KEY_COLUMN, *LOAD_ORDER_COLUMNS, "overall_status")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.log = VersionedTable(
            spark, f"{path}/log", _STATUS_LOG_SCHEMA, bucket_by=KEY_COLUMN
        )
        schema = f"{_STATUS_LOG_SCHEMA}, from_status string"
        self.entries = KeyedTable(
            spark,
            f"{path}/entries",
            schema,
            [KEY_COLUMN, *_ROW_ID_COLUMNS],
            bucket_by=KEY_COLUMN,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        statuses_df = select_status_observations(
            batch_df.dropna(subset=KEY_COLUMN)
        ).distinct()
        with cached(
            statuses_df.withColumn("day", to_utc_date(LOADED_AT))
        ) as incoming_df:
            first_day = incoming_df.agg(F.min("day")).first()[0]
            if first_day is None:
                return
            self.log.append(incoming_df, batch_id)
            affected_keys_df = incoming_df.select(KEY_COLUMN).distinct()
            log_df = self.log.read_keys(affected_keys_df)
            entries_df = self.entries.read_keys(affected_keys_df)
            self.entries.upsert(
                _compute_corrections(log_df, entries_df, col("day") >= first_day),
                batch_id,
            )

    def result(self) -> DataFrame:
        changes_df = self.entries.read().where(col("from_status") != col("to_status"))
        changed_at = col(LOADED_AT).alias("changed_at")
        return changes_df.select(
            *_ROW_ID_COLUMNS, KEY_COLUMN, "from_status", "to_status", changed_at
        )


def _compute_corrections(
    log_df: DataFrame, entries_df: DataFrame, in_window: Column
) -> DataFrame:
    """Return rows in the reprocessing window whose previous status disagrees with the entries.

    A row without a stored entry is treated as having had no status change.

    A trial's status is constant between its last entry before the window and the start of the
    window, so that entry is used as the baseline in place of the trial's entire earlier log.
    """
    window_log_df = log_df.where(in_window)
    baseline_df = latest_per_key(
        entries_df.where(~in_window).drop("from_status"),
        [KEY_COLUMN],
        LOAD_ORDER_COLUMNS,
    )
    recomputed_df = with_previous_status(
        window_log_df.unionByName(baseline_df), sample_from=window_log_df
    )
    existing_df = entries_df.where(in_window).select(
        *_ROW_ID_COLUMNS, struct("from_status").alias("entry")
    )
    entry = col("entry")
    implied_from_status = when(entry.isNull(), col("to_status")).otherwise(
        entry["from_status"]
    )
    joined_df = recomputed_df.where(in_window).join(
        existing_df, _ROW_ID_COLUMNS, "left"
    )
    return joined_df.where(~col("from_status").eqNullSafe(implied_from_status))
