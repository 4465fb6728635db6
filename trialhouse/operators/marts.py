"""The four marts: counts of staged trials by month, status and country.

Each accepts an optional ``weight`` column that is summed instead of counting rows. With -1 for
removed rows and +1 for added rows, the same definition yields an incremental delta for the mart.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from trialhouse.functions.dates import truncate_to_month
from trialhouse.functions.labels import status_label
from trialhouse.functions.lists import split_countries, is_country

DEFAULT_KEYWORD = "cancer"


def filter_condition(staged: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Return trials with a start date and a case-insensitive substring match on ``condition``."""
    has_keyword = col("condition").contains(keyword.lower())
    return staged.where(has_keyword & col("start_date").isNotNull())


def explode_countries(trials: DataFrame, whole_names: bool = False) -> DataFrame:
    """Explode each trial's country list into one row per entry, in a new ``country`` column."""
    return trials.withColumn(
        "country", explode(split_countries(whole_names=whole_names))
    )


def count_monthly_starts(staged: DataFrame, weight: str | None = None) -> DataFrame:
    """Count trial starts per month. Months with no starts are omitted."""
    dated_trials = staged.where(col("start_date").isNotNull())
    return dated_trials.groupBy(_start_month()).agg(
        _total(weight).alias("trials_started")
    )


def condition_starts_monthly(
    staged: DataFrame, keyword: str = DEFAULT_KEYWORD, weight: str | None = None
) -> DataFrame:
    """Count trial starts per month for conditions matching ``keyword``."""
    return count_monthly_starts(filter_condition(staged, keyword), weight)


def status_counts(trials: DataFrame, weight: str | None = None) -> DataFrame:
    """Count trials per status, including those without a start date."""
    return trials.groupBy(_status_column()).agg(_total(weight).alias("n"))


def status_starts_monthly(staged: DataFrame, weight: str | None = None) -> DataFrame:
    """Count trial starts per month and status."""
    dated_trials = staged.where(col("start_date").isNotNull())
    return dated_trials.groupBy(_start_month(), _status_column()).agg(
        _total(weight).alias("trials_started")
    )


def country_counts(trials: DataFrame, weight: str | None = None) -> DataFrame:
    """Count occurrences of each country. Entries are not deduplicated within a trial."""
    country_rows = explode_countries(trials).where(is_country("country"))
    return country_rows.groupBy("country").agg(_total(weight).alias("n"))


class Mart(NamedTuple):
    """A mart's transformation and its measure and dimension columns."""

    compute: Callable[..., DataFrame]
    measure: str
    month: str | None = None
    label: str | None = None

    @property
    def dimensions(self) -> list[str]:
        return [name for name in (self.month, self.label) if name]

    @property
    def schema(self) -> str:
        column_types = (
            (self.month, "date"),
            (self.label, "string"),
            (self.measure, "bigint"),
        )
        return ", ".join(f"{name} {dtype}" for name, dtype in column_types if name)


MARTS = {
    "cancer_starts_monthly": Mart(
        condition_starts_monthly, "trials_started", month="month"
    ),
    "status_distribution": Mart(status_counts, "n", label="overall_status"),
    "starts_by_status_month": Mart(
        status_starts_monthly, "trials_started", month="month", label="overall_status"
    ),
    "country_counts": Mart(country_counts, "n", label="country"),
}


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts into one ``model, month, label, n`` table, ignoring names not in ``MARTS``."""
    normalized_marts = [
        marts[name].selectExpr(
            f"'{name}' AS model",
            f"CAST({mart.month or 'NULL'} AS date) AS month",
            f"CAST({mart.label or 'NULL'} AS string) AS label",
            f"CAST({mart.measure} AS bigint) AS n",
        )
        for name, mart in MARTS.items()
        if name in marts
    ]
    return reduce(DataFrame.unionByName, normalized_marts)


def with_previous_counts(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each unioned mart row's count in ``previous`` as ``n_before``, or 0 for new rows."""
    join_key = struct("model", "month", "label").alias("cell")
    previous_counts = previous.select(join_key, col("n").alias("n_before"))
    return (
        current.select("*", join_key)
        .join(previous_counts, "cell", "left")
        .drop("cell")
        .fillna(0, "n_before")
    )


def cast_counts_to_int(counts: DataFrame) -> DataFrame:
    """Cast the operators' 64-bit counts to the 32-bit integers used in published reports."""
    bigint_columns = [name for name, dtype in counts.dtypes if dtype == "bigint"]
    return counts.withColumns({name: col(name).cast("int") for name in bigint_columns})


def _start_month() -> Column:
    return truncate_to_month("start_date").alias("month")


def _status_column() -> Column:
    return status_label().alias("overall_status")


def _total(weight: str | None) -> Column:
    return count("*") if weight is None else F.sum(weight)
