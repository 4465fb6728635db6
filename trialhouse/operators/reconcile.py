"""Merge page loads so that out-of-order arrival and reprocessing do not affect the result.

A load may be validated after later loads, or revalidated when more of its pages have landed. The
trials and the ledger must still end up as if every load had been applied exactly once, in order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from trialhouse.operators.loads import (
    APPLY_ORDER,
    UNREADABLE,
    accepted_rows,
    starts_part,
)
from trialhouse.schemas import ATTRIBUTE_COLUMNS, KEY_COLUMN, TRIAL_COLUMNS

OUTCOME_LOADED = "loaded"

_UPSERT_COLUMNS = (*TRIAL_COLUMNS, "load_id")


def compute_trial_changes(
    batch: DataFrame,
    rejected: DataFrame,
    stored: DataFrame,
    rollback_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the ``schemas.CURRENT_TRIAL_SCHEMA`` rows that a batch changes.

    ``stored`` holds the existing rows for the batch's keys. ``credited_before`` is the load that
    the key's insert was previously attributed to. Keys in ``rollback_keys`` are first reset to
    their state before any page load, so the batch must contain all of their loads. A key left
    without a row after the rollback has a null ``_loaded_at``.
    """
    sort_key = struct(*APPLY_ORDER)
    row = struct(*_UPSERT_COLUMNS)
    incoming = (
        accepted_rows(batch, rejected)
        .groupBy(KEY_COLUMN)
        .agg(F.min(sort_key).alias("first"), max_by(row, sort_key).alias("last"))
    )
    existing = stored.select(
        KEY_COLUMN,
        row.alias("row"),
        "inserted_by",
        when(col("inserted_by").isNull(), coalesce("original", row)).alias("original"),
        col("inserted_by.load_id").alias("credited_before"),
    )
    is_rolled_back = lit(False)
    if rollback_keys is not None:
        is_rolled_back = col("is_undone").isNotNull()
        existing = existing.join(
            rollback_keys.withColumn("is_undone", lit(True)), KEY_COLUMN, "left"
        ).withColumns(
            {
                "row": when(is_rolled_back, col("original")).otherwise(col("row")),
                "inserted_by": when(~is_rolled_back, col("inserted_by")),
            }
        )

    # Any load overwrites an initial row, but a late-arriving load never overwrites a newer one.
    old_version, new_version = (
        struct(*(col(side)[name] for name in APPLY_ORDER)) for side in ("row", "last")
    )
    is_newer = col("last").isNotNull() & (
        col("row.load_id").isNull() | (new_version > old_version)
    )
    latest_row = when(is_newer, col("last")).otherwise(col("row"))
    inserted_by = when(col("original").isNull(), least("inserted_by", "first"))
    is_reattributed = ~inserted_by["load_id"].eqNullSafe(col("credited_before"))
    changed = existing.join(incoming, KEY_COLUMN, "full").where(
        is_newer | is_reattributed | is_rolled_back
    )
    return changed.select(
        KEY_COLUMN,
        *(latest_row[name].alias(name) for name in (*ATTRIBUTE_COLUMNS, *APPLY_ORDER)),
        inserted_by.alias("inserted_by"),
        "original",
        "credited_before",
    )


def compute_ledger_changes(
    batch: DataFrame, rejected: DataFrame, changes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return ledger rows for the batch's loads and for prior loads whose inserts are reattributed.

    ``outcome`` is ``fetch_failed``, ``bad_keys``, ``empty`` or ``loaded``. A new key counts as an
    insert for the first accepted load that contains it. Every other occurrence counts as an update.
    """
    insert_deltas = (
        changes.selectExpr(
            "stack(2, inserted_by.load_id, 1, credited_before, -1) AS (load_id, n)"
        )
        .dropna()
        .groupBy("load_id")
        .agg(F.sum("n").alias("gained"))
        .where(col("gained") != 0)
    )
    load_counts = batch.groupBy("load_id").agg(
        count_if(starts_part()).alias("n_pages"), count("study_no").alias("n_studies")
    )
    load_stats = struct("n_pages", "n_studies", "reason")
    batch_stats = load_counts.join(rejected, "load_id", "left").select(
        "load_id", load_stats.alias("new")
    )
    ledger_stats = ledger.select("load_id", load_stats.alias("old"), "inserted")
    n_inserted = zeroifnull("inserted") + zeroifnull("gained")
    reason = col("facts.reason")
    n_studies = col("facts.n_studies")
    outcome = (
        when(reason == UNREADABLE, "fetch_failed")
        .when(reason.isNotNull(), "bad_keys")
        .when(n_studies == 0, "empty")
        .otherwise(OUTCOME_LOADED)
    )
    return (
        batch_stats.join(insert_deltas, "load_id", "full")
        .join(ledger_stats, "load_id", "left")
        .withColumn("facts", coalesce("new", "old"))
        .select(
            "load_id",
            "facts.*",
            outcome.alias("outcome"),
            n_inserted.alias("inserted"),
            when(reason.isNull(), n_studies - n_inserted).otherwise(0).alias("updated"),
        )
    )
