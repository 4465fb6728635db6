"""Trial counts for every combination of the dashboard's dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    size,
    when,
)

from trialhouse.functions.dates import truncate_to_month
from trialhouse.functions.labels import status_label, type_label
from trialhouse.functions.lists import split_countries

DIMENSIONS = ("month", "overall_status", "study_type", "country")
CUBE_SCHEMA = (
    "month date, overall_status string, study_type string, country string, n bigint"
)


def build_cube(staged: DataFrame) -> DataFrame:
    """Count trials with a start date for each subset of the four dimensions; null means all values.

    A trial is counted once per country, or under ``''`` if it has none. Country counts are
    therefore not additive, so each trial also emits a null-country row for the overall total.
    The other dimensions are then rolled up by summing, which avoids a distinct count.
    """
    trials = staged.where(col("start_date").isNotNull()).select(
        truncate_to_month("start_date").alias("month"),
        status_label().alias("overall_status"),
        type_label().alias("study_type"),
        array_distinct(split_countries()).alias("countries"),
    )
    countries = when(size("countries") > 0, col("countries")).otherwise(array(lit("")))
    countries_with_total = array_append(countries, lit(None).cast("string"))
    base_counts = (
        trials.withColumn("country", explode(countries_with_total))
        .groupBy(*DIMENSIONS)
        .count()
    )
    grouping_sets = [["country"]]
    for dimension in DIMENSIONS[:-1]:
        grouping_sets += [[*grouping, dimension] for grouping in grouping_sets]
    return base_counts.groupingSets(grouping_sets, *DIMENSIONS).agg(
        F.sum("count").alias("n")
    )


def slice_cube(cube: DataFrame, *group_by: str, **filters: object) -> DataFrame:
    """Return cube counts by the ``group_by`` dimensions, applying equality ``filters`` to others."""
    unknown_dimensions = {*group_by, *filters} - set(DIMENSIONS)
    if unknown_dimensions:
        raise ValueError(f"not dimensions of the cube: {sorted(unknown_dimensions)}")
    for name in DIMENSIONS:
        if name in filters:
            cube = cube.where(col(name) == filters[name])
        else:
            cube = cube.where(
                col(name).isNotNull() if name in group_by else col(name).isNull()
            )
    return cube.select(*group_by, "n")
