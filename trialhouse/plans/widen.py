"""Add columns to an existing snapshot and backfill them from the stored raw responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct, try_variant_get, when

from trialhouse.functions.documents import only_integer, variant_string_or_null
from trialhouse.operators import pages as page_steps
from trialhouse.operators.balance import filter_by_keys
from trialhouse.plans.warehouse import Warehouse
from trialhouse.schemas import KEY_COLUMN, TRIAL_COLUMNS, TRIALS_SCHEMA
from trialhouse.scratch import materialize
from trialhouse.sources.tables import VersionedTable

_READERS_BY_TYPE = {
    "string": lambda value: nullif(variant_string_or_null(value), lit("")),
    "bigint": only_integer,
}


@dataclass(frozen=True)
class StudyField:
    """A new column's name, dotted ``path`` under a study's ``protocolSection``, and type.

    Empty strings and values of a different JSON type become null.
    """

    name: str
    path: str
    type: str = "string"

    def __post_init__(self):
        if self.type not in _READERS_BY_TYPE:
            raise ValueError(
                f"the type of {self.name} must be one of: {', '.join(_READERS_BY_TYPE)}"
            )
        if not self.name.isidentifier() or self.name.lower() in TRIAL_COLUMNS:
            raise ValueError(f"{self.name!r} cannot be the name of a new column")

    def value(self) -> Column:
        """Extract this field from a fully parsed ``study`` variant column."""
        variant_value = try_variant_get(
            "study", f"$.protocolSection.{self.path}", "variant"
        )
        return _READERS_BY_TYPE[self.type](variant_value).alias(self.name)


def add_snapshot_columns(
    warehouse: Warehouse,
    pages: DataFrame,
    runs: DataFrame,
    fields: Sequence[StudyField],
) -> DataFrame:
    """Rewrite the snapshot with ``fields`` appended to its nine base columns, and read it back.

    Each trial's values come from its row's source document, so only pages of loads still referenced
    by a current row are parsed. Trials from other sources get nulls. The next load rebuilds the
    snapshot with only the base columns, so rerun this after every load.
    """
    version = warehouse.current.head().number
    is_from_page = col("inserted_by").isNotNull() | col("original").isNotNull()
    trials = warehouse.current.read(version)
    trials = trials.select(
        *TRIAL_COLUMNS, when(is_from_page, col("load_id")).alias("load_id")
    )
    source_load_ids = materialize(
        trials.select("load_id").dropna().distinct(), "owning-loads"
    )
    parsed_pages = page_steps.parse_pages(
        filter_by_keys(pages, source_load_ids, "load_id"), page_steps.WHOLE_STUDIES
    )
    added_fields = struct(*(field.value() for field in fields)).alias("added")
    studies = page_steps.explode_studies(parsed_pages)
    studies = studies.select(
        *page_steps.PAGE_POSITION, page_steps.study_key(), added_fields
    )
    grouped_studies = page_steps.filter_within_page_limit(studies, runs).groupBy(
        "load_id", KEY_COLUMN
    )
    enriched_trials = trials.join(
        grouped_studies.agg(F.max("added").alias("added")),
        ["load_id", KEY_COLUMN],
        "left",
    )

    schema = ", ".join(
        [TRIALS_SCHEMA, *(f"{field.name} {field.type}" for field in fields)]
    )
    snapshot = VersionedTable(warehouse.spark, warehouse.snapshot.folder.path, schema)
    snapshot.replace(
        enriched_trials.select(*TRIAL_COLUMNS, "added.*"), progress=version
    )
    warehouse.refresh_snapshot()
    return snapshot.read()
