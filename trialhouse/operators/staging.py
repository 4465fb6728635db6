"""The staging model that the marts are built on."""

from pyspark.sql import DataFrame

from trialhouse.functions.dates import parse_iso_date
from trialhouse.functions.text import lower_or_empty
from trialhouse.schemas import DATE_COLUMNS, STUDY_COLUMNS


def stage_columns(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Lowercase ``condition`` and parse the date columns, skipping any that ``rows`` lacks.

    Partial and malformed dates become null. Invalid calendar dates also become null, or fail the
    query if ``strict`` is set. Other columns pass through unchanged.
    """
    staged_columns = {"condition": lower_or_empty("condition")}
    staged_columns.update({name: parse_iso_date(name, strict) for name in DATE_COLUMNS})
    return rows.withColumns(
        {name: expr for name, expr in staged_columns.items() if name in rows.columns}
    )


def stage_trials(trials: DataFrame, strict: bool = False) -> DataFrame:
    """Select the eight study columns and apply :func:`stage_columns`."""
    return stage_columns(trials.select(*STUDY_COLUMNS), strict)
