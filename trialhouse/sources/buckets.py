"""Bucketed storage layout for the version directories of a table.

Rows are hash-bucketed and sorted by one column, so key lookups read only the matching buckets and
joins on that column never shuffle the stored rows. Spark only uses bucketing metadata from its
catalog, so each table is registered there as an external table. The catalog entry holds no data
and is recreated whenever it is missing.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract

BUCKET_COUNT_CONF_KEY = "spark.trialhouse.buckets"
VERSION_COLUMN = "version"

_MIN_BUCKETS = 16
_BUCKET_ID_PATTERN = r"_(\d+)\."
# CREATE TABLE IF NOT EXISTS can fail if another thread creates the table concurrently.
_CATALOG_LOCK = Lock()


def default_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a new table: as configured, or two per core (at least 16)."""
    configured_count = spark.conf.get(BUCKET_COUNT_CONF_KEY, None)
    return int(
        configured_count or max(_MIN_BUCKETS, 2 * spark.sparkContext.defaultParallelism)
    )


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec for the table at ``path``: ``count`` buckets, hashed on ``column``."""

    spark: SparkSession
    path: str
    schema: str
    column: str
    count: int

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write bucketed files to a new directory. AQE splits large buckets across tasks."""
        temp_table = f"default.trialhouse_draft_{uuid4().hex}"
        rebalanced_df = df.withColumn("_bucket", self._number()).hint(
            "rebalance", "_bucket"
        )
        writer = (
            rebalanced_df.drop("_bucket")
            .write.bucketBy(self.count, self.column)
            .sortBy(self.column)
        )
        writer.saveAsTable(temp_table, "parquet", path=output_dir)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def scan(
        self, version_paths: Mapping[int, str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the given directories with a ``version`` column, filtered to ``keys_df`` if set."""
        with _CATALOG_LOCK:
            df = self._register(version_paths).where(
                col(VERSION_COLUMN).isin(*version_paths)
            )
        if keys_df is None:
            return df
        bucket_ids = [
            row[0] for row in keys_df.select(self._number()).distinct().collect()
        ]
        file_bucket_id = regexp_extract(
            "_metadata.file_name", _BUCKET_ID_PATTERN, 1
        ).cast("int")
        # Match the bucket count, or Spark would shuffle the join side with fewer partitions.
        lookup_keys_df = keys_df.select(self.column).repartition(
            self.count, self.column
        )
        return df.where(file_bucket_id.isin(bucket_ids)).join(
            lookup_keys_df, self.column, "left_semi"
        )

    def _number(self) -> Column:
        return pmod(F.hash(self.column), lit(self.count))

    def _register(self, version_paths: Mapping[int, str]) -> DataFrame:
        layout_key = f"{self.path} {self.schema} {self.column} {self.count}"
        table_name = (
            f"default.trialhouse_{sha256(layout_key.encode()).hexdigest()[:32]}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, {VERSION_COLUMN} int) USING parquet
                PARTITIONED BY ({VERSION_COLUMN})
                CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS
                LOCATION {_quote_sql_string(self.path)}"""
        )
        partition_specs = (
            f"PARTITION ({VERSION_COLUMN}={version}) LOCATION {_quote_sql_string(path)}"
            for version, path in version_paths.items()
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return self.spark.table(table_name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
