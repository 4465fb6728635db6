"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from trialhouse.scratch import materialize

_UNIFORM_RESOLUTION = 1 << 52


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def document_key() -> Column:
    """Return a composite key of id and text hash, as ids alone may be null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def annotate(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on ``key``, then add or replace the columns from ``build_columns``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.
    The join is null-safe, and adaptive query execution can split a skewed key.
    """
    match_col = temp_column_name()
    lookup_struct_df = lookup_df.select(struct("*").alias(match_col))
    joined_df = df.join(lookup_struct_df, key.eqNullSafe(col(match_col)["key"]), "left")
    return joined_df.withColumns(build_columns(col(match_col))).drop(match_col)


def with_running_total(
    df: DataFrame,
    value: Column,
    output_col: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of each group.

    Groups are range-partitioned and summed in parallel, so no group has to fit in a single task.
    """
    partitioned_df = df.repartitionByRange(*by, *order)
    range_key = struct(*by, spark_partition_id().alias("range"))
    partitioned_df = materialize(
        partitioned_df.withColumn("stretch", range_key), "ranges"
    )

    def sum_preceding(amount: Column, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_rows), lit(0))

    group_key = col("stretch").withField("range", lit(0))
    offset = sum_preceding(
        F.sum(value), Window.partitionBy(group_key).orderBy("stretch")
    )
    offsets_df = partitioned_df.groupBy("stretch").agg(offset.alias(output_col))
    total = col(output_col) + sum_preceding(
        value, Window.partitionBy("stretch").orderBy(*order)
    )
    return (
        partitioned_df.join(offsets_df, "stretch")
        .withColumn(output_col, total)
        .drop("stretch")
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value strictly between 0 and 1 that is stable across retries."""
    return (
        pmod(xxhash64(*seeds), lit(_UNIFORM_RESOLUTION)) + 0.5
    ) / _UNIFORM_RESOLUTION


def bounded_sample(
    df: DataFrame, id_column: str, max_rows: int, n_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` out of ``n_rows``, for model fitting."""
    random_value = deterministic_uniform(id_column)
    return (
        df.where(random_value * n_rows < max_rows).orderBy(random_value).limit(max_rows)
    )


def is_holdout() -> Column:
    """Flag the fixed 25% of documents that are held out from training for model evaluation."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2)
