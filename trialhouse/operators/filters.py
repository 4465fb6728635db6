"""Apply a single set of dashboard filters. Each filter is a predicate on the scan.

A selection that is None or empty applies no filter. Null and blank entries never match, so a
selection containing only those rejects every trial.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, like, lit
from pyspark.sql.types import DateType

from trialhouse.functions.dates import shift_month, parse_iso_date
from trialhouse.functions.labels import status_label, type_label
from trialhouse.functions.lists import split_countries
from trialhouse.functions.text import lower_or_empty, to_like_pattern

DEFAULT_WINDOW_MONTHS = 36

Selection = Sequence[str | None] | None


@dataclass(frozen=True)
class TrialFilter:
    """Filter criteria selected on the dashboard.

    Both bounds are truncated to the month, so only the first day of the end month is included
    unless ``whole_end_month`` is set. The start defaults to 36 months ago and the end to today.
    """

    start_month: date | None = None
    end_month: date | None = None
    statuses: Selection = None
    study_types: Selection = None
    countries: Selection = None
    search_text: str | None = None
    whole_end_month: bool = False

    def window(self, today: date | None = None) -> tuple[date, date]:
        """Return the inclusive lower and upper bounds for the start date."""
        today = today or date.today()
        start = self.start_month or shift_month(today, -DEFAULT_WINDOW_MONTHS)
        end = (self.end_month or today).replace(day=1)
        if self.whole_end_month:
            end = shift_month(end, 1) - timedelta(days=1)
        return start.replace(day=1), end


def filter_trials(
    trials: DataFrame, trial_filter: TrialFilter, today: date | None = None
) -> DataFrame:
    """Keep trials that match all criteria in ``trial_filter``. Trials with no start date are dropped."""
    trials = filter_start_window(trials, *trial_filter.window(today))
    trials = filter_status(trials, trial_filter.statuses)
    trials = filter_study_type(trials, trial_filter.study_types)
    trials = search_text(trials, trial_filter.search_text)
    return filter_countries(trials, trial_filter.countries)


def filter_start_window(
    trials: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Keep raw or staged trials with a valid start date between the bounds, inclusive."""
    start = col("start_date")
    if isinstance(trials.schema["start_date"].dataType, DateType):
        return trials.where(start.between(first_day, last_day))
    # Full ISO dates sort as text, and a string range is pushed down to Parquet, unlike a parsed date.
    in_range = start.between(first_day.isoformat(), last_day.isoformat())
    return trials.where(in_range & parse_iso_date(start).isNotNull())


def filter_status(trials: DataFrame, statuses: Selection) -> DataFrame:
    """Keep trials whose lower-cased status is in ``statuses``."""
    return (
        trials.where(status_label().isin(_non_blank_entries(statuses)))
        if statuses
        else trials
    )


def filter_study_type(trials: DataFrame, study_types: Selection) -> DataFrame:
    """Keep trials whose study type is in ``study_types``; matching is case- and whitespace-sensitive."""
    return (
        trials.where(type_label().isin(_non_blank_entries(study_types)))
        if study_types
        else trials
    )


def filter_countries(trials: DataFrame, countries: Selection) -> DataFrame:
    """Keep trials that list any of ``countries``, without duplicating rows."""
    if not countries:
        return trials
    selected = lit(_non_blank_entries(countries)).cast("array<string>")
    return trials.where(arrays_overlap(split_countries(), selected))


def search_text(trials: DataFrame, query: str | None) -> DataFrame:
    """Keep trials whose title or conditions match case-insensitively; ``%`` and ``_`` are wildcards."""
    if not query or not query.strip():
        return trials
    pattern = to_like_pattern(lit(query))
    return trials.where(
        like(lower_or_empty("condition"), pattern)
        | like(lower_or_empty("brief_title"), pattern)
    )


def _non_blank_entries(selection: Sequence[str | None]) -> list[str]:
    return [entry for entry in selection if entry and not entry.isspace()]
