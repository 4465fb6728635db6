"""Approximate aggregations over the load log, using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from trialhouse.functions.dates import truncate_to_month, parse_iso_date, to_utc_date
from trialhouse.functions.labels import status_label
from trialhouse.functions.lists import distinct_conditions, split_countries
from trialhouse.operators.balance import merge_group_id
from trialhouse.schemas import KEY_COLUMN, LOADED_AT

COVERAGE_SCHEMA = "country string, month date, sketch binary"

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the count error is below 0.04% of total mentions.
_MAX_TRACKED_CONDITIONS = 10_000
_COUNT_ERROR_TOLERANCE = 0.0005


def build_coverage_sketches(load_rows: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the fetched trials per country and UTC load month."""
    # Hash the key because the sketch ignores empty strings.
    hashed_rows = load_rows.where(col(KEY_COLUMN).isNotNull()).select(
        xxhash64(KEY_COLUMN).alias("key_hash"),
        truncate_to_month(to_utc_date(LOADED_AT)).alias("month"),
        "location_country",
    )
    return (
        hashed_rows.withColumn("country", explode(split_countries()))
        .groupBy("country", "month")
        .agg(hll_sketch_agg("key_hash", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trials per country and month, plus country totals with a null ``month``.

    Sketches in the same group are merged, so new loads can simply append theirs to the stored ones.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_trials")
    grouping_sets = [["country", "month"], ["country"]]
    return sketches.groupingSets(grouping_sets, "country", "month").agg(estimate)


def estimate_update_age_quantiles(load_rows: DataFrame) -> DataFrame:
    """Estimate per-status quantiles of the days between a record's last update and its load."""
    age_days = datediff(to_utc_date(LOADED_AT), parse_iso_date("last_update_post_date"))
    quantiles = percentile_approx("age", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        load_rows.select(status_label().alias("overall_status"), age_days.alias("age"))
        .groupBy("overall_status")
        .agg(count("age").alias("n"), quantiles.alias("ages"))
        .where(col("n") > 0)
        .select(
            "overall_status",
            "n",
            *(col("ages")[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_conditions(
    load_rows: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every condition that accounts for at least ``min_share`` of all mentions.

    The result may include false positives up to 0.1 percentage points below ``min_share``. Each
    task keeps a frequent-items sketch, so the long tail of rare spellings is never shuffled.
    """
    threshold = min_share - _COUNT_ERROR_TOLERANCE
    if threshold < _COUNT_ERROR_TOLERANCE:
        raise ValueError(f"min_share must be at least {2 * _COUNT_ERROR_TOLERANCE}")
    partial_sketches = (
        load_rows.select(explode(distinct_conditions()).alias("condition"))
        .groupBy(merge_group_id())
        .agg(
            expr(
                f"approx_top_k_accumulate(condition, {_MAX_TRACKED_CONDITIONS})"
            ).alias("sketch"),
            count("*").alias("mentions"),
        )
    )
    # Group by a constant so empty input yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_CONDITIONS})").alias(
            "sketch"
        ),
        F.sum("mentions").alias("total_mentions"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {2 * int(1 / threshold)})")
    counts = merged_sketch.select(
        inline(top_k).alias("condition", "approx_mentions"), "total_mentions"
    )
    return counts.where(col("approx_mentions") >= threshold * col("total_mentions"))
