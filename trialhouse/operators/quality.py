"""Generic data quality checks: not-null, uniqueness and primary key constraints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from trialhouse.schemas import KEY_COLUMN

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single pass, returning ``failures`` and ``rows_checked`` for each column."""
    null_counts = rows.agg(
        count("*").alias("rows_checked"),
        *(count_if(col(name).isNull()).alias(name) for name in columns),
    )
    return null_counts.unpivot("rows_checked", list(columns), "column_name", "failures")


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its row count ``n``."""
    return _value_counts(rows, column).where(col("value").isNotNull() & (col("n") > 1))


def check_keys(rows: DataFrame, key: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return primary key violations (null or duplicate keys), optionally within each group."""
    counts = rows.groupBy(*group_by, key).agg(count("*").alias("n"))
    violation = when(col(key).isNull(), NULL_KEY).when(col("n") > 1, DUPLICATE_KEY)
    return counts.withColumn("violation", violation).where(col("violation").isNotNull())


def check_batch_keys(load_rows: DataFrame) -> DataFrame:
    """Return the key violations that fail a load. A source row stored twice is not a violation."""
    return check_keys(
        load_rows.select("load_id", "row_no", KEY_COLUMN).distinct(),
        KEY_COLUMN,
        ["load_id"],
    )


def run_checks(
    rows: DataFrame, not_null: Sequence[str], unique: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check: ``column_name, test, rows_checked, failures, passed``.

    A uniqueness check counts one failure per duplicated value. An empty table passes.
    """
    results = [check_not_null(rows, not_null).withColumn("test", lit("not_null"))]
    for column in unique:
        is_duplicate = col("value").isNotNull() & (col("n") > 1)
        results.append(
            _value_counts(rows, column).agg(
                lit(column).alias("column_name"),
                lit("unique").alias("test"),
                coalesce(F.sum("n"), lit(0)).alias("rows_checked"),
                count_if(is_duplicate).alias("failures"),
            )
        )
    return reduce(DataFrame.unionByName, results).select(
        "column_name",
        "test",
        "rows_checked",
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(col(column).alias("value")).agg(count("*").alias("n"))
