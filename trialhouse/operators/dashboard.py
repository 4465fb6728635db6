"""Build the dashboard tables: filter facets, charts and the trial listing.

Ties are always broken by name or key in code point order, so results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from trialhouse.functions.dates import truncate_to_month, parse_iso_date
from trialhouse.functions.labels import status_label, type_label
from trialhouse.functions.lists import split_countries
from trialhouse.functions.text import has_text
from trialhouse.operators.balance import merge_group_id
from trialhouse.operators.marts import explode_countries
from trialhouse.schemas import KEY_COLUMN

# Dashboard row limits for the country facet, country chart, monthly series and trial listing.
COUNTRY_FACET_LIMIT = 50
TOP_COUNTRIES_LIMIT = 20
TRAILING_MONTHS = 24
LISTING_ROW_LIMIT = 500

LISTING_COLUMNS = (
    KEY_COLUMN,
    "brief_title",
    "overall_status",
    "study_type",
    "start_date",
    "location_country",
)


def status_facet(trials: DataFrame) -> DataFrame:
    """Return the distinct lower-cased statuses as ``s``, excluding missing values."""
    with_status = trials.where(has_text("overall_status"))
    return with_status.select(lower("overall_status").alias("s")).distinct()


def study_type_facet(trials: DataFrame) -> DataFrame:
    """Return the distinct study types as ``t``, labelling missing values ``Unknown``."""
    return trials.select(type_label().alias("t")).where(has_text("t")).distinct()


def country_facet(trials: DataFrame, k: int = COUNTRY_FACET_LIMIT) -> DataFrame:
    """Return the top ``k`` countries as ``c``, most frequent first."""
    return top_countries(trials, k).select(col("country").alias("c"))


def compute_facets(trials: DataFrame, k: int = COUNTRY_FACET_LIMIT) -> DataFrame:
    """Compute all three facets in a single pass, as rows of ``facet``, ``label`` and count ``n``."""
    status = when(has_text("overall_status"), lower("overall_status"))
    study_type = when(has_text(type_label()), type_label())
    labels = concat(array(status, study_type), coalesce(split_countries(), array()))
    facet = coalesce(get(lit(["s", "t"]), "position"), lit("c")).alias("facet")
    facet_values = trials.select(
        posexplode_outer(labels).alias("position", "label")
    ).dropna()
    counts = facet_values.groupBy(facet, "label").agg(count("*").alias("n"))
    # Apply the top-k limit only to countries by giving every other value its own window partition.
    counts = counts.withColumn(
        "contest", when(col("facet") != "c", struct("facet", "label"))
    )
    return top_k(counts, k, [desc("n"), asc("label")], ["contest"]).drop("contest")


def top_countries(trials: DataFrame, k: int = TOP_COUNTRIES_LIMIT) -> DataFrame:
    """Return the top ``k`` countries with their count ``n``, most frequent first.

    All of a trial's countries are counted, not only those selected in a filter.
    """
    counts = explode_countries(trials).groupBy("country").agg(count("*").alias("n"))
    return top_k(counts, k, [desc("n"), asc("country")])


def recent_trials(
    trials: DataFrame, k: int = LISTING_ROW_LIMIT, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` filtered trials with the latest start dates, overall or ``per`` group."""
    labelled = trials.withColumns(
        {"overall_status": status_label(), "study_type": type_label()}
    )
    listing = labelled.select(*per, *LISTING_COLUMNS)
    if not per:
        grouped = listing.withColumn("group", merge_group_id())
        listing = top_k(grouped, k, listing_order(), ["group"]).drop("group")
    return top_k(listing, k, listing_order(), per)


def listing_order() -> list[Column]:
    """Order by latest start date. Filtered trials have full ISO dates, which sort correctly as text."""
    return [desc("start_date"), asc(KEY_COLUMN)]


def trailing_months(monthly: DataFrame, k: int = TRAILING_MONTHS) -> DataFrame:
    """Return the last ``k`` rows of a monthly series, ascending. Missing months are not counted."""
    return top_k(monthly, k, [desc("month")]).orderBy("month")


def status_month_pivot(
    start_counts: DataFrame, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Pivot trial start counts to one row per month and one column per status, filling nulls with 0.

    If ``statuses`` is omitted, the pivot values are inferred from the data, which takes an extra pass.
    """
    pivot_values = list(dict.fromkeys(statuses)) if statuses else None
    pivoted = (
        start_counts.groupBy("month")
        .pivot("overall_status", pivot_values)
        .sum("trials_started")
    )
    # Statuses are free text and unsafe as column names, so use temporary positional names.
    temp_columns = [f"cell_{index}" for index in range(1, len(pivoted.columns))]
    return (
        pivoted.toDF("month", *temp_columns)
        .fillna(0)
        .orderBy("month")
        .toDF(*pivoted.columns)
    )


def build_chart_panels(trials: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate filtered trials into the four chart panels, as rows of ``panel, month, label, n``.

    ``monthly``, ``status`` and ``month_status`` hold trial counts, and ``countries`` holds
    :func:`top_countries`. All four are computed in a single pass: each trial emits one trial-level
    row plus one row per country, and the three trial count panels are rolled up by summing.
    """
    trial_dimensions = trials.select(
        *per,
        truncate_to_month(parse_iso_date("start_date")).alias("month"),
        status_label().alias("status"),
        coalesce(split_countries(), array()).alias("countries"),
    )
    countries_with_total = array_prepend("countries", lit(None).cast("string"))
    is_trial_row = col("country").isNull()
    base_counts = (
        trial_dimensions.withColumn("country", explode(countries_with_total))
        .withColumns(
            {name: when(is_trial_row, col(name)) for name in ("month", "status")}
        )
        .groupBy(*per, "month", "status", "country")
        .count()
    )
    unpivot_expr = """stack(4,
        'monthly', month, NULL,
        'status', NULL, status,
        'month_status', month, status,
        'countries', NULL, country) AS (panel, month, label)"""
    counts = (
        base_counts.select(*per, "count", expr(unpivot_expr))
        .dropna(how="all", subset=["month", "label"])
        .groupBy(*per, "panel", "month", "label")
        .agg(F.sum("count").alias("n"))
    )
    # Apply the top-k limit only to countries by giving every other row its own window partition.
    partition_key = when(col("panel") != "countries", struct("panel", "month", "label"))
    order = [desc("n"), asc("label")]
    top_rows = top_k(
        counts.withColumn("contest", partition_key),
        TOP_COUNTRIES_LIMIT,
        order,
        [*per, "contest"],
    )
    return top_rows.drop("contest")


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task shuffles at most ``k`` rows per group."""
    if not per:
        return df.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("_rank", rank).where(col("_rank") <= k).drop("_rank")
