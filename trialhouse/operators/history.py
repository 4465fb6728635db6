"""Derive trial snapshots and change history from the load log.

A trial's *observations* are its stored row plus every loaded row, ordered by
``schemas.LOAD_ORDER_COLUMNS``. No loads are rejected here, and keys must match exactly. One study
may appear in nearly every load, so comparisons between adjacent rows use :class:`SkewAwareWindow`.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    unix_seconds,
    when,
)

from trialhouse.functions.dates import (
    SECONDS_PER_DAY,
    parse_iso_date,
    to_utc_date,
    utc_midnight,
)
from trialhouse.functions.labels import status_label
from trialhouse.operators.balance import broadcast_if_small, join_lookup
from trialhouse.operators.keys import latest_per_key
from trialhouse.operators.timeline import (
    SkewAwareWindow,
    lead,
    max_preceding,
    lag,
    count_following,
    count_preceding,
)
from trialhouse.schemas import (
    ATTRIBUTE_COLUMNS,
    KEY_COLUMN,
    LOAD_ORDER_COLUMNS,
    LOADED_AT,
    TRIAL_COLUMNS,
)
from trialhouse.scratch import materialize

HISTORY_SCHEMA = (
    f"{KEY_COLUMN} string, version_no int, {', '.join(f'{name} string' for name in ATTRIBUTE_COLUMNS)}, "
    "valid_from timestamp, valid_to timestamp, n_rows bigint"
)


def observations_from_snapshot(trials: DataFrame) -> DataFrame:
    """Return stored trials with a non-null key as observations with null ``load_id`` and ``row_no``."""
    null_load_columns = (
        "CAST(NULL AS bigint) AS load_id",
        "CAST(NULL AS int) AS row_no",
    )
    return trials.selectExpr(*TRIAL_COLUMNS, *null_load_columns).where(
        col(KEY_COLUMN).isNotNull()
    )


def observations_from_loads(load_rows: DataFrame) -> DataFrame:
    """Return loaded rows with a non-null key as observations."""
    return load_rows.selectExpr(*TRIAL_COLUMNS, "load_id", "row_no").where(
        col(KEY_COLUMN).isNotNull()
    )


def sightings(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Union the snapshot and load observations, keeping duplicates."""
    return observations_from_snapshot(trials).unionByName(
        observations_from_loads(load_rows)
    )


def latest_snapshot(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Return the latest observation of each trial. Values from different rows are never mixed."""
    return latest_per_key(
        sightings(trials, load_rows), [KEY_COLUMN], LOAD_ORDER_COLUMNS
    ).select(*TRIAL_COLUMNS)


def snapshot_as_of(
    trials: DataFrame, load_rows: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the point-in-time snapshot at ``as_of``, ignoring rows that landed later."""
    is_loaded = col(LOADED_AT) <= as_of
    has_landed = col("landed_at") <= as_of
    return latest_snapshot(
        trials.where(is_loaded), load_rows.where(is_loaded & has_landed)
    )


def snapshot_diff(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Return one row per trial and attribute where the latest observation differs from the stored row."""
    latest = latest_per_key(
        observations_from_loads(load_rows), [KEY_COLUMN], LOAD_ORDER_COLUMNS
    )
    stored = trials.select(
        KEY_COLUMN,
        col(LOADED_AT).alias("stored_at"),
        _attributes_struct().alias("stored"),
    )
    is_new = col("stored_at").isNull()
    is_updated = (col(LOADED_AT) >= col("stored_at")) & (
        _attributes_struct() != col("stored")
    )
    stack_args = ", ".join(
        f"'{name}', stored.{name}, {name}" for name in ATTRIBUTE_COLUMNS
    )
    old_value = col("old_value")
    new_value = col("new_value")
    change_type = (
        when(is_new, "inserted")
        .when(old_value.isNull(), "filled")
        .when(new_value.isNull(), "cleared")
        .otherwise("changed")
    )
    return (
        latest.join(stored, KEY_COLUMN, "left")
        .where(is_new | is_updated)
        .selectExpr(
            KEY_COLUMN,
            "stored_at",
            f"stack({len(ATTRIBUTE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .where(~old_value.eqNullSafe(new_value))
        .select(
            KEY_COLUMN, "column_name", change_type.alias("change"), old_value, new_value
        )
    )


def trial_history(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive observations with equal attributes.

    Reverting to earlier values creates a new version. ``valid_to`` is null for the current version.
    """
    version_start = struct(col(LOADED_AT).alias("at"), "later_rows")
    versions = (
        SkewAwareWindow.of(sightings(trials, load_rows), KEY_COLUMN, LOAD_ORDER_COLUMNS)
        .annotate(before=lag(_attributes_struct()), later_rows=count_following())
        .where(~_attributes_struct().eqNullSafe(col("before")))
        .annotate(earlier_versions=count_preceding(), next_start=lead(version_start))
        .rows()
    )
    return versions.select(
        KEY_COLUMN,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *ATTRIBUTE_COLUMNS,
        col(LOADED_AT).alias("valid_from"),
        col("next_start.at").alias("valid_to"),
        (col("later_rows") - coalesce("next_start.later_rows", lit(-1))).alias(
            "n_rows"
        ),
    )


def count_load_changes(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Count the inserted, changed, unchanged and null-key rows in each load.

    Rows are compared by the SHA-256 digest of their attributes to avoid shuffling the full text.
    """
    digest = unhex(sha2(to_json(_attributes_struct()), 256)).alias("digest")
    digests = sightings(trials, load_rows).select(
        KEY_COLUMN, *LOAD_ORDER_COLUMNS, digest
    )
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == col("digest"), "unchanged")
        .otherwise("changed")
    )
    keyed_rows = (
        SkewAwareWindow.of(digests, KEY_COLUMN, LOAD_ORDER_COLUMNS)
        .annotate(before=lag(col("digest")))
        .rows()
        .where(col("load_id").isNotNull())
        .select("load_id", change_type.alias("kind"))
    )
    null_key_rows = (
        load_rows.where(col(KEY_COLUMN).isNull()).select("load_id", "row_no").distinct()
    )
    classified = keyed_rows.unionByName(
        null_key_rows.select("load_id", lit("keyless").alias("kind"))
    )
    change_types = ("inserted", "changed", "unchanged", "keyless")
    return classified.groupBy("load_id").agg(
        *(count_if(col("kind") == name).alias(name) for name in change_types)
    )


def find_stale_overwrites(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Return loaded rows whose update date is older than that of an earlier observation of the trial."""
    update_dates = sightings(trials, load_rows).select(
        KEY_COLUMN,
        *LOAD_ORDER_COLUMNS,
        parse_iso_date("last_update_post_date").alias("delivered_date"),
    )
    is_stale = col("delivered_date") < col("newest_before")
    return (
        SkewAwareWindow.of(update_dates, KEY_COLUMN, LOAD_ORDER_COLUMNS)
        .annotate(newest_before=max_preceding(col("delivered_date")))
        .rows()
        .where(col("load_id").isNotNull() & is_stale)
        .select("load_id", "row_no", KEY_COLUMN, "delivered_date", "newest_before")
    )


def select_status_observations(observations: DataFrame) -> DataFrame:
    """Select each observation's key, load order columns and status (as ``to_status``)."""
    return observations.select(
        KEY_COLUMN, *LOAD_ORDER_COLUMNS, status_label().alias("to_status")
    )


def with_previous_status(
    statuses: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``from_status`` to :func:`select_status_observations` output; null in each trial's first row."""
    window = SkewAwareWindow.of(statuses, KEY_COLUMN, LOAD_ORDER_COLUMNS, sample_from)
    return window.annotate(from_status=lag(col("to_status"))).rows()


def status_transitions(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Count the occurrences and distinct trials for each direct transition between two statuses."""
    return (
        with_previous_status(select_status_observations(sightings(trials, load_rows)))
        .where(col("from_status") != col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct(KEY_COLUMN).alias("n_trials"),
        )
    )


def status_durations(trials: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Count the intervals spent in each status, with the mean duration in days of the closed ones.

    An interval runs from the first observation with a status to the next with a different status.
    """
    status = col("to_status")
    start_seconds = unix_seconds(LOADED_AT)
    intervals = (
        SkewAwareWindow.of(
            select_status_observations(sightings(trials, load_rows)),
            KEY_COLUMN,
            LOAD_ORDER_COLUMNS,
        )
        .annotate(from_status=lag(status))
        .where(~status.eqNullSafe(col("from_status")))
        .annotate(ended=lead(start_seconds))
        .rows()
    )
    return intervals.groupBy(status.alias("overall_status")).agg(
        count("*").alias("n_spells"),
        count("ended").alias("n_ended"),
        (avg(col("ended") - start_seconds) / SECONDS_PER_DAY).alias("mean_days"),
    )


def daily_status_counts(
    trials: DataFrame, load_rows: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count the trials in each status at the end of every UTC day in the date range.

    To avoid exploding trials by day, each transition emits +1 for the new status and -1 for the
    old, and the counts are running sums. Each window partition holds at most one row per day.
    """
    end_exclusive = last_day + timedelta(days=1)
    statuses = select_status_observations(sightings(trials, load_rows))
    day = greatest(to_utc_date(LOADED_AT), lit(first_day)).alias("day")
    transitions = (
        statuses.where(col(LOADED_AT) < utc_midnight(end_exclusive))
        .groupBy(KEY_COLUMN, day)
        .agg(max_by("to_status", struct(*LOAD_ORDER_COLUMNS)).alias("to_status"))
        .withColumn(
            "from_status",
            F.lag("to_status").over(Window.partitionBy(KEY_COLUMN).orderBy("day")),
        )
        .where(~col("to_status").eqNullSafe(col("from_status")))
    )
    daily_deltas = (
        transitions.selectExpr(
            "day", "stack(2, to_status, 1, from_status, -1) AS (overall_status, step)"
        )
        .where(col("overall_status").isNotNull())
        .groupBy("overall_status", "day")
        .agg(F.sum("step").alias("step"))
    )
    status_window = Window.partitionBy("overall_status").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "n": F.sum("step").over(status_window),
            "until": date_sub(
                coalesce(F.lead("day").over(status_window), lit(end_exclusive)), 1
            ),
        }
    )
    days = explode(sequence("day", "until")).alias("day")
    return running_totals.where(col("n") > 0).select(days, "overall_status", "n")


def find_dropped_trials(load_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return trials that a search previously returned but are missing from its latest non-empty load."""
    non_empty_loads = runs.select("load_id", "search_id", "loaded_at").join(
        load_rows.select("load_id").distinct(), "load_id", "left_semi"
    )
    ranked_loads = (
        SkewAwareWindow.of(
            non_empty_loads, "search_id", ["loaded_at", "load_id"], sample_from=runs
        )
        .annotate(later_loads=count_following())
        .rows()
    )
    loads = broadcast_if_small(materialize(ranked_loads, "loads"))
    return (
        join_lookup(observations_from_loads(load_rows), loads, "load_id")
        .groupBy("search_id", KEY_COLUMN)
        .agg(
            F.max("loaded_at").alias("last_seen_at"),
            F.min("later_loads").alias("loads_missed"),
        )
        .where(col("loads_missed") > 0)
    )


def _attributes_struct() -> Column:
    """Pack the seven attributes into a struct, whose fields are compared with null-safe equality."""
    return struct(*ATTRIBUTE_COLUMNS)
