"""Base class for streaming jobs.

Rows may arrive arbitrarily late and must still be processed, so no watermark is used. Spark's state
store could therefore never evict anything, so state is kept in versioned tables instead, where it
can be pruned, compacted and queried.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from trialhouse.schemas import LOAD_ROWS_SCHEMA


class StreamJob(ABC):
    """Streams Parquet files from a landing directory, with tables and checkpoint under ``path``."""

    input_schema = LOAD_ROWS_SCHEMA
    # Spark cannot prune columns through foreachBatch, so each job declares the columns it needs.
    input_columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since Spark replays it after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def read(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        return reader.schema(self.input_schema).parquet(landing_dir)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Without a ``trigger_interval``, the query stops once all available files are processed.
        """
        reader = self.spark.readStream
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.read(reader, landing_dir)
            .select(*self.input_columns)
            .writeStream.foreachBatch(self.process)
            .queryName(f"{type(self).__name__} {self.path}")
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, max_batch_bytes: int | None = None) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(landing_dir, max_batch_bytes=max_batch_bytes).awaitTermination()

    def backfill(
        self, log_df: DataFrame, landing_dir: str, cutoffs: Sequence[datetime] = ()
    ) -> DataFrame:
        """Replay a stored log through the job by ``landed_at`` and return the result.

        The query stops at each of ``cutoffs`` and restarts once the next rows have been written.
        """

        def write_and_process(df: DataFrame) -> None:
            df.select(*self.input_columns).write.mode("append").parquet(landing_dir)
            self.catch_up(landing_dir)

        for cutoff in sorted(cutoffs):
            write_and_process(log_df.where(col("landed_at") < cutoff))
            log_df = log_df.where(col("landed_at") >= cutoff)
        write_and_process(log_df)
        return self.result()
