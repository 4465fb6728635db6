"""Readers for raw UTF-8 landing files named ``<load_id>_<page_no>.json`` or ``<load_id>.csv``.

Each format is read into the schema of its input table. Files with other names are ignored.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from trialhouse.operators.balance import join_lookup
from trialhouse.operators.timeline import SkewAwareWindow, sum_preceding
from trialhouse.scratch import materialize

_RESPONSE_FILE_PATTERN = r"/(-?[0-9]+)_([0-9]+)\.json\z"
_CSV_FILE_PATTERN = r"\A(-?[0-9]+)\.csv\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 64 << 10


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost so that scans pack more small files into each task.

    By default Spark counts each file as at least 4 MB, and so starts a task for every 32 files.
    An open cost already set on the session is left unchanged.
    """
    if spark.conf.get(_OPEN_COST_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_CONF_KEY, _OPEN_COST_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_CONF_KEY)


def read_response_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read saved responses as ``study_pages``, with the file modification time as ``landed_at``."""
    return load_response_pages(spark.read, landing_dir)


def load_response_pages(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """Like :func:`read_response_files`, but using the given batch or streaming reader."""
    files_df = reader.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    )
    return files_df.select(
        regexp_extract("path", _RESPONSE_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("load_id"),
        regexp_extract("path", _RESPONSE_FILE_PATTERN, 2)
        .try_cast("int")
        .alias("page_no"),
        lit(None).cast("string").alias("page_token"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
        col("modificationTime").alias("landed_at"),
    ).dropna(subset=["load_id", "page_no"])


def read_csv_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read headerless CSV files as ``csv_lines``, splitting records on unquoted line feeds.

    Spark's multi-line CSV reader uses one task per file and silently repairs malformed quotes.
    Instead, files are read as splittable text, and the number of quotes before a line determines
    whether it continues a record. A file with an unclosed quote yields a single record with a null
    ``csv_text``.
    """
    line_text = col("value")
    lines_df = spark.read.text(
        landing_dir, lineSep="\n", pathGlobFilter="*.csv"
    ).select(
        regexp_extract("_metadata.file_name", _CSV_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("load_id"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        line_text.alias("csv_text"),
        (octet_length(line_text) - octet_length(replace(line_text, lit('"')))).alias(
            "quotes"
        ),
    )
    with many_files_per_task(spark):
        lines_df = materialize(
            lines_df.dropna(subset="load_id").hint("rebalance"), "csv-lines"
        )
    malformed_files_df = (
        lines_df.groupBy("load_id")
        .agg(F.sum("quotes").alias("n"))
        .where(_is_odd(col("n")))
    )
    malformed_files_df = materialize(
        malformed_files_df.selectExpr("load_id", "1 AS line_no"), "unclosed-files"
    )
    records_df = _merge_multiline_records(
        join_lookup(lines_df, malformed_files_df, "load_id", "left_anti")
    )
    return records_df.unionByName(malformed_files_df, allowMissingColumns=True)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    starts_in_quotes = _is_odd(col("quotes_before"))
    ends_in_quotes = _is_odd(col("quotes_before") + col("quotes"))
    numbered_df = (
        SkewAwareWindow.of(lines_df, "load_id", ["split", "position"])
        .annotate(quotes_before=sum_preceding(col("quotes")))
        .annotate(records_before=sum_preceding((~ends_in_quotes).cast("int")))
        .rows()
        .withColumn("line_no", (col("records_before") + 1).cast("int"))
    )
    sorted_lines = sort_array(collect_list(struct("split", "position", "csv_text")))
    multiline_df = (
        numbered_df.where(starts_in_quotes | ends_in_quotes)
        .groupBy("load_id", "line_no")
        .agg(array_join(sorted_lines["csv_text"], "\n").alias("csv_text"))
    )
    return multiline_df.union(
        numbered_df.where(~starts_in_quotes & ~ends_in_quotes).select(
            *multiline_df.columns
        )
    )


def _is_odd(count: Column) -> Column:
    return count % 2 == 1
