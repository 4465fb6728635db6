"""Join and partitioning helpers that mitigate data skew and balance work across the cluster."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    struct,
)

MAX_BROADCAST_ROWS_SETTING = "spark.trialhouse.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = "500000"
_MAX_BROADCAST_BYTES = 64 << 20
_NUM_MERGE_GROUPS = 256

TASK_ROWS_SETTING = "spark.trialhouse.taskRows"
_DEFAULT_TASK_ROWS = "150000"


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table that has no null keys.

    Spark broadcasts ``lookup`` if it is small. Otherwise, adaptive query execution (AQE) splits the
    hot key across tasks, but only if both sides are shuffled solely for this join: it skips the
    optimization when an aggregate before or after the join shares its partitioning. Null-safe
    equality partitions on derived expressions that no aggregate shares, so AQE can still split it.
    """
    renamed = lookup.withColumnRenamed(key, "_lookup")
    return rows.join(renamed, col(key).eqNullSafe(col("_lookup")), how).drop("_lookup")


def is_small(rows: DataFrame) -> bool:
    """Scan a DataFrame and return whether its row count and size are within the broadcast limits."""
    max_rows = rows.sparkSession.conf.get(
        MAX_BROADCAST_ROWS_SETTING, _DEFAULT_MAX_BROADCAST_ROWS
    )
    if rows.count() > int(max_rows):
        return False
    row_bytes = octet_length(struct("*").cast("string"))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` passes :func:`is_small`; otherwise let Spark plan the join.

    Skips both the size check and the hint if plan statistics already put the table within Spark's
    auto-broadcast threshold.
    """
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    if estimated_bytes <= sql_conf.autoBroadcastJoinThreshold():
        return lookup
    return broadcast(lookup) if is_small(lookup) else lookup


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on ``key``, broadcasting a small key set to avoid a shuffle."""
    return join_lookup(rows, broadcast_if_small(keys.select(key)), key, "left_semi")


def merge_group_id() -> Column:
    """Map the partition ID to one of 256 groups for two-stage aggregation.

    Merging per group first keeps the final task of a global aggregation from having to read the
    output of every upstream task.
    """
    return spark_partition_id() % _NUM_MERGE_GROUPS


def repartition_if_needed(rows: DataFrame, *cols: str) -> DataFrame:
    """Repartition to the default parallelism if the input would use fewer than half of the cores.

    Use before expensive per-row work. Large inputs are returned unchanged, without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *cols)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def estimate_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Estimate the partition count for a stage whose tasks buffer their rows to sort or cache them."""
    return math.ceil(
        n_rows / max(int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS)), 1)
    )
