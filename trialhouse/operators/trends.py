"""Trends and forecasts of monthly trial starts per host country."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from trialhouse.functions.dates import months_since, parse_iso_date
from trialhouse.functions.lists import distinct_countries

_MONTHS_PER_YEAR = 12


def starts_trend_by_country(
    trials: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Build a gap-filled monthly time series for each country that has a dated trial.

    ``last_12_months`` is a rolling sum that includes the current month. ``growth`` is its ratio to
    the same sum a year earlier, or null if that was 0.
    """
    lookback_start = 1 - 2 * _MONTHS_PER_YEAR
    month_index = col("month_no")
    # Put out-of-range starts in one unused bucket to bound the size of each country's map.
    month_bucket = when(
        month_index.between(lookback_start, months - 1), month_index
    ).otherwise(months)
    series = (
        _starts(trials, first_month)
        .groupBy("country", month_bucket.alias("month_no"))
        .count()
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("month_no", "count"))).alias("starts")
        )
        .withColumn("month_no", _explode_month_range(lookback_start, months))
        .withColumn(
            "trials_started", coalesce(try_element_at("starts", month_index), lit(0))
        )
    )
    window = Window.partitionBy("country").orderBy("month_no")
    rolling_sum = F.sum("trials_started").over(
        window.rowsBetween(1 - _MONTHS_PER_YEAR, Window.currentRow)
    )
    growth = try_divide(
        "last_12_months", lag("last_12_months", _MONTHS_PER_YEAR).over(window)
    )
    return (
        series.withColumn("last_12_months", rolling_sum)
        .withColumn("growth", growth)
        .where(month_index >= 0)
        .select(
            "country",
            _month_from_index(first_month),
            "trials_started",
            "last_12_months",
            "growth",
        )
    )


def forecast_monthly_starts(
    trials: DataFrame, first_month: date, months: int, horizon: int = _MONTHS_PER_YEAR
) -> DataFrame:
    """Forecast starts per country from a least-squares fit over ``months`` months, clipped at 0.

    Months with no starts count as 0. Since the month indices are fixed, the fit needs only two
    aggregates per country: the number of starts and the sum of their month indices.
    """
    if months < 2:
        raise ValueError("a trend needs at least two months")
    month_index = col("month_no")
    sums = (
        _starts(trials, first_month)
        .where(month_index.between(0, months - 1))
        .groupBy("country")
        .agg(count("*").alias("starts"), F.sum(month_index).alias("moment"))
    )
    mean_index = (months - 1) / 2
    squared_deviations = months * (months**2 - 1) / 12
    slope = (col("moment") - mean_index * col("starts")) / squared_deviations
    prediction = col("starts") / months + slope * (month_index - mean_index)
    return sums.withColumn(
        "month_no", _explode_month_range(months, months + horizon)
    ).select(
        "country",
        _month_from_index(first_month),
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def _starts(trials: DataFrame, first_month: date) -> DataFrame:
    """Return one row per dated trial and host country, with its offset from ``first_month``."""
    dated_trials = trials.withColumn("start_date", parse_iso_date("start_date")).dropna(
        subset="start_date"
    )
    indexed_trials = dated_trials.withColumn(
        "month_no", months_since(first_month, "start_date")
    )
    return indexed_trials.select(
        "month_no", explode(distinct_countries()).alias("country")
    )


def _explode_month_range(start: int, stop: int) -> Column:
    return explode(sequence(lit(start), lit(stop - 1), lit(1)))


def _month_from_index(first_month: date) -> Column:
    return add_months(lit(first_month.replace(day=1)), col("month_no")).alias("month")
