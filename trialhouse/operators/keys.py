"""Deduplication and upsert helpers for tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

REPLACED_COLUMN = "replaced"


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row according to ``order``. Nulls sort first.

    Ties are broken by the remaining columns, so the result does not depend on input order. Partial
    aggregation means each task shuffles only one row per key, however many it reads.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    sortable_row = struct(struct(*order), struct(*value_columns).alias("row"))
    latest = df.groupBy(*key_columns).agg(F.max(sortable_row)["row"].alias("row"))
    return latest.selectExpr(
        *(
            f"`{name}`" if name in key_columns else f"row.`{name}`"
            for name in df.columns
        )
    )


def upsert_by_key(
    target: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. Unmatched target rows are retained."""
    unmatched = target.join(updates, list(key_columns), "left_anti")
    return unmatched.select(*target.columns).unionByName(
        updates.select(*target.columns)
    )


def select_newer_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the incoming rows that have a new key or sort after the stored row by ``order``.

    Both inputs must have one row per key. The added ``replaced`` struct holds the stored row, or
    null for a new key.
    """
    sort_key = struct(*order)
    value_columns = [
        name for name in stored.columns if name not in (*key_columns, REPLACED_COLUMN)
    ]
    existing = stored.select(
        *key_columns,
        sort_key.alias("stored_position"),
        struct(*value_columns).alias(REPLACED_COLUMN),
    )
    is_newer = coalesce(sort_key > col("stored_position"), lit(True))
    return (
        incoming.join(existing, list(key_columns), "left")
        .where(is_newer)
        .drop("stored_position")
    )
