"""Hourly metrics for monitoring ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    expr,
    floor,
    timestamp_seconds,
    unix_micros,
    when,
)

from trialhouse.functions.dates import SECONDS_PER_HOUR, epoch_hours
from trialhouse.operators.balance import filter_by_keys
from trialhouse.schemas import KEY_COLUMN, LOAD_ORDER_COLUMNS, LOADED_AT
from trialhouse.scratch import cached
from trialhouse.sources.tables import KeyedTable, VersionedTable
from trialhouse.streaming.job import StreamJob

LATE_AFTER_SECONDS = SECONDS_PER_HOUR

_BITMASK_COLUMNS = ("n_rows", "keyless", "late_rows")
_BITMASK_SCHEMA = ", ".join(f"{name} bigint" for name in _BITMASK_COLUMNS)


class LoadVolume(StreamJob):
    """Counts rows, loads, null keys and late arrivals per UTC hour of load time.

    To deduplicate redelivered rows no matter how late they arrive, ``seen`` tracks each row as one
    bit in a per-load bitmap of 64-bit words. Setting a bit is idempotent. The table is partitioned
    by day, so a micro-batch reads only the affected days, even if they are far apart, and
    recomputes only the affected hours.
    """

    input_columns = (KEY_COLUMN, *LOAD_ORDER_COLUMNS, "landed_at")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        seen_schema = (
            f"hour bigint, load_id bigint, word int, {_BITMASK_SCHEMA}, day int"
        )
        self.seen = VersionedTable(
            spark, f"{path}/seen", seen_schema, partition_by="day"
        )
        counts_schema = f"hour bigint, n_loads bigint, {_BITMASK_SCHEMA}"
        self.counts = KeyedTable(spark, f"{path}/counts", counts_schema, ["hour"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._divide_by_day()
        with cached(_partition_by_day(_build_row_bitmasks(batch_df))) as bitmasks_df:
            affected_days = [
                row.day for row in bitmasks_df.select("day").distinct().collect()
            ]
            if not affected_days:
                return
            self.seen.append(bitmasks_df, batch_id)
            seen_df = self.seen.read().where(col("day").isin(affected_days))
            affected_df = filter_by_keys(
                seen_df, bitmasks_df.select("hour").distinct(), "hour"
            )
            self.counts.upsert(_compute_hourly_counts(affected_df), batch_id)

    def result(self) -> DataFrame:
        hour_start = timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        return self.counts.read().select(
            hour_start, "n_rows", "n_loads", "keyless", "late_rows"
        )

    def _divide_by_day(self) -> None:
        """Run a one-time migration of unpartitioned state to the day-partitioned layout."""
        head = self.seen.head()
        if head.folders and not head.partition_by:
            self.seen.replace(_partition_by_day(self.seen.read()))


def _partition_by_day(bitmasks_df: DataFrame) -> DataFrame:
    return bitmasks_df.withColumn("day", floor(col("hour") / 24).cast("int")).hint(
        "rebalance", "day"
    )


def _build_row_bitmasks(df: DataFrame) -> DataFrame:
    word_index = expr("shiftright(row_no, 6)")
    row_bit = expr("shiftleft(1L, row_no & 63)")
    delay_micros = unix_micros("landed_at") - unix_micros(LOADED_AT)
    is_late = delay_micros > LATE_AFTER_SECONDS * 1_000_000
    return df.groupBy(
        epoch_hours(LOADED_AT).alias("hour"), "load_id", word_index.alias("word")
    ).agg(
        bit_or(row_bit).alias("n_rows"),
        bit_or(when(col(KEY_COLUMN).isNull(), row_bit).otherwise(0)).alias("keyless"),
        bit_or(when(is_late, row_bit).otherwise(0)).alias("late_rows"),
    )


def _compute_hourly_counts(bitmasks_df: DataFrame) -> DataFrame:
    merged_df = bitmasks_df.groupBy("hour", "load_id", "word").agg(
        *(bit_or(name).alias(name) for name in _BITMASK_COLUMNS)
    )
    return merged_df.groupBy("hour").agg(
        count_distinct("load_id").alias("n_loads"),
        *(F.sum(bit_count(name)).alias(name) for name in _BITMASK_COLUMNS),
    )
