"""Skew-aware window functions for data where one key may hold a large share of the rows.

A window partitioned by key sends all rows of a key to one task. This module uses a small sample to
detect skewed keys and choose range boundaries that split them into slices. Windows are evaluated
within each slice, then combined with a table of per-slice summaries to account for other slices.
Sampling affects only the partitioning, never the result. All other keys use a plain window.

Partition counts are derived from row counts. Adaptive query execution (AQE) uses compressed size,
and the rows of one key compress so well that it would coalesce all its slices back into one task.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from trialhouse.operators.balance import estimate_num_partitions
from trialhouse.scratch import cached

MIN_SLICE_ROWS_SETTING = "spark.trialhouse.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = "20000"
_SLICES_PER_PARTITION = 4
_MIN_SAMPLES_PER_SLICE = 16
_MAX_SAMPLES_PER_SLICE = 64
# At most 2x this many boundaries are collected, and 4x this many summaries are broadcast.
_MAX_SLICES = 50_000
# Spark adds the partition index to the seed, so the seeds of two samples must be far apart.
_DOWNSAMPLING_SEED = 1 << 40

_SLICE_COLUMN = "_slice"
_TIMESTAMP_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


class WindowFunction(NamedTuple):
    """A window function that can be evaluated per slice and combined across slices.

    ``look`` evaluates the function over a window of either rows or slice summaries. ``summarize``
    aggregates a slice's values, given their sort keys. ``combine`` merges the result from the row's
    own slice with the result from the other slices.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column) -> WindowFunction:
    """Return the previous row's ``value``, which must be non-null; null for a key's first row."""
    return WindowFunction(
        value, lambda v, window: F.lag(v).over(window), max_by, coalesce
    )


def lead(value: Column) -> WindowFunction:
    """Return the next row's ``value``, which must be non-null; null for a key's last row."""
    return WindowFunction(
        value, lambda v, window: F.lead(v).over(window), min_by, coalesce
    )


def max_preceding(value: Column) -> WindowFunction:
    """Return the maximum ``value`` over all preceding rows."""

    def evaluate(values: Column, window: WindowSpec) -> Column:
        return F.max(values).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowFunction(value, evaluate, lambda v, _: F.max(v), greatest)


def sum_preceding(value: Column) -> WindowFunction:
    """Sum ``value``, which must be non-null, over all preceding rows."""
    return _additive_window_function(
        value, lambda v, window: _cumulative_sum(v, window, Window.currentRow) - v
    )


def count_preceding() -> WindowFunction:
    """Count the preceding rows."""
    return sum_preceding(lit(1))


def count_following() -> WindowFunction:
    """Count the following rows."""

    def evaluate(counts: Column, window: WindowSpec) -> Column:
        # Spark evaluates a frame from the current row to the end in quadratic time.
        total = _cumulative_sum(counts, window, Window.unboundedFollowing)
        return total - _cumulative_sum(counts, window, Window.currentRow)

    return _additive_window_function(lit(1), evaluate)


def _additive_window_function(
    value: Column, evaluate: Callable[[Column, WindowSpec], Column]
) -> WindowFunction:
    return WindowFunction(
        value, evaluate, lambda v, _: F.sum(v), lambda local, offset: local + offset
    )


def _cumulative_sum(values: Column, window: WindowSpec, frame_end: int) -> Column:
    return F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, frame_end))


@dataclass(frozen=True)
class SkewAwareWindow:
    """Rows ordered within each key: ``whole`` holds non-skewed keys and ``sliced`` skewed keys."""

    key: str
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> Self:
        """Build a window over rows with non-null keys, deduplicating them.

        Rows with the same key and order values are assumed to be exact duplicates. ``sample_from``
        is an optional DataFrame that is cheaper to scan and has the same distribution as ``rows``.
        """
        sort_keys = (rows if sample_from is None else sample_from).select(key, *order)
        boundaries, num_partitions = _sample_slice_boundaries(sort_keys, key, order)
        sliced = None
        if boundaries:
            is_skewed = col(key).isin(
                sorted({boundary[key] for boundary in boundaries})
            )
            sliced = _assign_slice_ids(
                rows.where(is_skewed).distinct(), boundaries, sort_keys.schema
            )
            sliced = sliced.repartition(len(boundaries) + 1, key, _SLICE_COLUMN)
            rows = rows.where(~is_skewed)
        spark = rows.sparkSession
        if num_partitions > min(
            _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            rows = rows.repartition(num_partitions, key)
        # Duplicates of non-skewed keys are few and adjacent, so dropping them needs no extra shuffle.
        window = Window.partitionBy(key).orderBy(*order)
        is_first = F.row_number().over(window) == rank().over(window)
        unsliced = (
            rows.withColumn("_is_first", is_first).where("_is_first").drop("_is_first")
        )
        return cls(key, order, unsliced, sliced)

    def annotate(self, **window_funcs: WindowFunction) -> Self:
        """Add a column for each window function."""
        window = Window.partitionBy(self.key).orderBy(*self.order)
        result_columns = {
            name: func.look(func.value, window) for name, func in window_funcs.items()
        }
        sliced = None if self.sliced is None else self._annotate_slices(window_funcs)
        return replace(
            self, whole=self.whole.withColumns(result_columns), sliced=sliced
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent window functions see only the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def _annotate_slices(self, window_funcs: dict[str, WindowFunction]) -> DataFrame:
        slice_window = Window.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)
        sort_key = struct(*self.order)
        summary_aggs = []
        cross_slice_columns = {}
        result_columns = {}
        for name, func in window_funcs.items():
            summary_name = f"{name}_outside"
            summary_aggs.append(
                func.summarize(func.value, sort_key).alias(summary_name)
            )
            cross_slice_columns[summary_name] = func.look(
                col(summary_name), cross_slice_window
            )
            result_columns[name] = func.combine(
                func.look(func.value, slice_window), col(summary_name)
            )
        summaries = (
            self.sliced.groupBy(self.key, _SLICE_COLUMN)
            .agg(*summary_aggs)
            .withColumns(cross_slice_columns)
        )
        # Safe to broadcast: at most two slices per boundary, and _sample_slice_boundaries caps those.
        joined = self.sliced.join(
            broadcast(summaries), [self.key, _SLICE_COLUMN], "left"
        )
        return joined.withColumns(result_columns).drop(*cross_slice_columns)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sample_slice_boundaries(
    sort_keys: DataFrame, key: str, order: Sequence[str]
) -> tuple[list[dict], int]:
    """Return sorted slice boundaries and the estimated partition count for the full input.

    A key with fewer rows than one slice gets no boundary.

    The input is scanned once, at a sampling rate suited to the minimum slice size. Larger slices
    get more samples and so are more even. The sample is downsampled to bound each task's sort.
    """
    spark = sort_keys.sparkSession
    min_slice_rows = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, _DEFAULT_MIN_SLICE_ROWS)), 1
    )
    min_samples = min(_MIN_SAMPLES_PER_SLICE, min_slice_rows)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    with cached(sort_keys.sample(min_samples / min_slice_rows, seed=0)) as sample:
        sample_size = sample.count()
        num_partitions = estimate_num_partitions(
            spark, sample_size * min_slice_rows / min_samples
        )
        if sample_size <= min_samples:
            return [], num_partitions
        num_slices = min(
            max(_get_shuffle_partitions(spark), num_partitions) * _SLICES_PER_PARTITION,
            _MAX_SLICES,
        )
        target_size = min(sample_size, _MAX_SAMPLES_PER_SLICE * num_slices)
        boundaries = (
            sample.sample(target_size / sample_size, seed=_DOWNSAMPLING_SEED)
            .select(struct(key, *order).alias("cut"), row_number.alias("number"))
            .where(col("number") % max(min_samples, target_size // num_slices) == 0)
            .orderBy("cut")
            .limit(2 * num_slices)
        )
        json_rows = boundaries.select(to_json("cut", _TIMESTAMP_JSON_OPTIONS)).collect()
        return [json.loads(row[0]) for row in json_rows], num_partitions


def _assign_slice_ids(
    rows: DataFrame, boundaries: list[dict], sort_key_schema: StructType
) -> DataFrame:
    """Add a slice ID: the number of boundaries at or before the row, found by binary search."""
    boundary_array = from_json(
        lit(json.dumps(boundaries)), ArrayType(sort_key_schema), _TIMESTAMP_JSON_OPTIONS
    )
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def search_step(count: Column, stride: Column) -> Column:
        should_advance = get(boundary_array, count + stride - 1) <= col("_position")
        return when(should_advance, count + stride).otherwise(count)

    return (
        rows.withColumn("_position", struct(*sort_key_schema.names))
        .withColumn(_SLICE_COLUMN, aggregate(lit(strides), lit(0), search_step))
        .drop("_position")
    )
