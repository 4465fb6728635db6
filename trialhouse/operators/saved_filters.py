"""Evaluate all saved dashboard filters in a single pass over the trials.

Applies the rules of :mod:`trialhouse.operators.filters`, reading criteria from a table of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    like,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    year,
)

from trialhouse.functions.dates import truncate_to_month, parse_iso_date
from trialhouse.functions.labels import status_label, type_label
from trialhouse.functions.lists import split_countries
from trialhouse.functions.text import (
    has_text,
    is_substring_pattern,
    extract_like_literals,
    longest_string,
    lower_or_empty,
    to_like_pattern,
)
from trialhouse.operators.balance import broadcast_if_small, join_lookup
from trialhouse.operators.filters import DEFAULT_WINDOW_MONTHS
from trialhouse.schemas import KEY_COLUMN

MAX_INLINE_SEARCHES = 64
_NGRAM_LENGTH = 3
# A LIKE pattern, its longest literal substring, and whether a substring check alone is sufficient.
_SEARCH_COLUMNS = ("pattern", "needle", "needle_suffices")


def match_saved_filters(
    trials: DataFrame, filters: DataFrame, keep: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Return ``filter_id`` and the ``keep`` columns for each matching filter and trial pair.

    Start year is the join key, so a trial is only compared with filters whose date range overlaps
    that year. The trial columns used by the predicates are computed once, before the join.
    """
    trial_attributes = trials.select(
        *keep,
        parse_iso_date("start_date").alias("start_day"),
        status_label().alias("status_label"),
        type_label().alias("type_label"),
        split_countries().alias("pieces"),
        *_search_text_columns(),
    ).withColumn("start_year", year("start_day"))
    in_title, in_condition = _match_predicates(*map(col, _SEARCH_COLUMNS))
    is_match = (
        col("start_day").between(col("first_day"), col("last_day"))
        & _optional_predicate(
            "statuses", array_contains("statuses", col("status_label"))
        )
        & _optional_predicate(
            "study_types", array_contains("study_types", col("type_label"))
        )
        & _optional_predicate("countries", arrays_overlap("countries", "pieces"))
        & _optional_predicate("pattern", in_condition | in_title)
    )
    candidates = join_lookup(
        trial_attributes,
        broadcast_if_small(_explode_criteria_by_year(filters)),
        "start_year",
    )
    return candidates.where(is_match).select("filter_id", *keep)


def search_hit_counts(
    trials: DataFrame, filters: DataFrame, max_inline: int = MAX_INLINE_SEARCHES
) -> DataFrame:
    """Count the trials matching each filter's search text by title, by condition and by either.

    Filters without search text are omitted. Up to ``max_inline`` distinct patterns are inlined as
    literals in the scan. Above that, patterns are joined to the trials' n-grams on the prefix of
    their required substring.
    """
    searches = filters.select("filter_id", _like_pattern()).where(
        col("pattern").isNotNull()
    )
    patterns = _with_required_substring(searches.select("pattern").distinct())
    texts = trials.select(*_search_text_columns())
    collected_patterns = patterns.take(max_inline + 1)
    if 0 < len(collected_patterns) <= max_inline:
        hits = _match_patterns_inline(texts, collected_patterns)
    else:
        hits = _match_patterns_by_join(texts, patterns)
    counts = (
        hits.where(col("in_title") | col("in_condition"))
        .groupBy("pattern")
        .agg(
            count_if("in_title").alias("title_hits"),
            count_if("in_condition").alias("condition_hits"),
            count("*").alias("hits"),
        )
    )
    return join_lookup(searches, counts, "pattern", "left").drop("pattern").fillna(0)


def _match_patterns_inline(texts: DataFrame, patterns: Sequence[Row]) -> DataFrame:
    match_structs = [
        struct(*_match_result_columns(*map(lit, pattern))) for pattern in patterns
    ]
    return texts.select(inline(array(*match_structs)))


def _match_patterns_by_join(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    keyed_patterns = patterns.withColumn(
        "gram", F.substring("needle", 1, _NGRAM_LENGTH)
    )
    combined_text = concat("title_text", "condition_text")
    ngrams = [
        regexp_extract_all(combined_text, lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(_NGRAM_LENGTH + 1)
    ]
    ngram_index = texts.withColumn("gram", explode(array_distinct(concat(*ngrams))))
    candidates = join_lookup(ngram_index, broadcast_if_small(keyed_patterns), "gram")
    return candidates.select(*_match_result_columns(*map(col, _SEARCH_COLUMNS)))


def _match_result_columns(
    pattern: Column, substring: Column, is_substring_only: Column
) -> list[Column]:
    in_title, in_condition = _match_predicates(pattern, substring, is_substring_only)
    return [
        pattern.alias("pattern"),
        in_title.alias("in_title"),
        in_condition.alias("in_condition"),
    ]


def _explode_criteria_by_year(filters: DataFrame) -> DataFrame:
    """Explode each filter into one row per year of its date range. Unset criteria are null."""
    default_start = add_months("as_of", -DEFAULT_WINDOW_MONTHS)
    criteria = filters.select(
        "filter_id",
        truncate_to_month(coalesce("start_month", default_start)).alias("first_day"),
        truncate_to_month(coalesce("end_month", "as_of")).alias("last_day"),
        *(
            when(size(name) > 0, F.filter(name, has_text)).alias(name)
            for name in ("statuses", "study_types", "countries")
        ),
        _like_pattern(),
    )
    years = sequence(year("first_day"), year("last_day"))
    valid_criteria = _with_required_substring(criteria).where(
        col("first_day") <= col("last_day")
    )
    return valid_criteria.withColumn("start_year", explode(years))


def _search_text_columns() -> list[Column]:
    return [
        lower_or_empty("brief_title").alias("title_text"),
        lower_or_empty("condition").alias("condition_text"),
    ]


def _like_pattern() -> Column:
    return when(has_text("search_text"), to_like_pattern("search_text")).alias(
        "pattern"
    )


def _with_required_substring(patterns: DataFrame) -> DataFrame:
    return patterns.withColumns(
        {
            "needle": longest_string(extract_like_literals("pattern")),
            "needle_suffices": is_substring_pattern("pattern"),
        }
    )


def _match_predicates(
    pattern: Column, substring: Column, is_substring_only: Column
) -> list[Column]:
    """Build the title and condition predicates. LIKE is slow, so a substring check runs first."""
    return [
        col(text_column).contains(substring)
        & (is_substring_only | like(text_column, pattern))
        for text_column in ("title_text", "condition_text")
    ]


def _optional_predicate(criterion: str, predicate: Column) -> Column:
    return col(criterion).isNull() | predicate
