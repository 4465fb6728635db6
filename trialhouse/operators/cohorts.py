"""Select studies by condition and location, reproducing the registry's saved searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    forall,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from trialhouse.functions.lists import split_countries, split_raw_countries
from trialhouse.functions.text import (
    CANCER_SYNONYMS,
    longest_string,
    lower_or_empty,
    strip,
    words,
)
from trialhouse.operators.balance import broadcast_if_small, join_lookup
from trialhouse.schemas import KEY_COLUMN, STUDY_COLUMNS
from trialhouse.scratch import materialize

# Defaults for searches that do not specify a condition or location.
DEFAULT_TERM = "cancer"
DEFAULT_PLACES = ("Portugal", "Europe")

EXPRESSIONS = ("query_condition", "query_location")
FOUND, UNSUPPORTED = "found", "unsupported"
MAX_INLINE_COUNTRIES = 1000

_OR = r"\s+OR\s+"
_NOT = r"(?:\A|\s+)(?:AND\s+)?NOT\s+"
_OPERATOR = r"\b(?:OR|AND|NOT)\b"
_OUTER_BRACKETS = r"\A\(\s*((?:[^()]++|\([^()]*+\))*+)\)\z"
_BRACKETS_AS_TEXT = rf"\((?![^()]*{_OPERATOR})[^()]*\)"
_QUOTED_OPERATOR = rf'\A[^"]*+(?:"[^"]*+"[^"]*+)*?"[^"]*{_OPERATOR}'
_ANYWHERE = ""


def select_cohort(
    load_rows: DataFrame,
    country_places: DataFrame,
    term: str = DEFAULT_TERM,
    places: Sequence[str] = DEFAULT_PLACES,
) -> DataFrame:
    """Return the distinct loaded rows that contain ``term`` and have a site in one of ``places``.

    The term is matched as a case-insensitive substring of the title or conditions. Each place is a
    country or a region from ``country_places`` and must match exactly.
    """
    region_countries = (
        country_places.where(col("place").isin(*places)).select("country").dropna()
    )
    term = term.lower()
    matches_term = lower("condition").contains(term) | lower("brief_title").contains(
        term
    )
    country_names = [
        row.country
        for row in region_countries.distinct().take(MAX_INLINE_COUNTRIES + 1)
    ]
    if len(country_names) <= MAX_INLINE_COUNTRIES:
        has_site = exists(
            split_raw_countries(), lambda country: country.isin(*places, *country_names)
        )
        matched = load_rows.where(has_site & matches_term)
    else:
        place_names = explode(lit(list(places)).cast("array<string>")).alias("country")
        country_lookup = region_countries.union(
            load_rows.sparkSession.range(1, numPartitions=1).select(place_names)
        )
        sites = load_rows.where(matches_term).withColumn(
            "country", explode(split_raw_countries())
        )
        matched = join_lookup(sites, country_lookup, "country", "left_semi")
    return matched.select("load_id", "row_no", *STUDY_COLUMNS).distinct()


def get_saved_searches(runs: DataFrame) -> DataFrame:
    """Return each search's latest non-null expressions, or the defaults if no load recorded them."""
    defaults = (DEFAULT_TERM, " OR ".join(DEFAULT_PLACES))

    def latest_or_default(name: str, default: str) -> Column:
        sort_key = when(col(name).isNotNull(), struct("loaded_at", "load_id"))
        return coalesce(max_by(name, sort_key), lit(default)).alias(name)

    return runs.groupBy("search_id").agg(*map(latest_or_default, EXPRESSIONS, defaults))


def replay_searches(
    searches: DataFrame, trials: DataFrame, country_places: DataFrame
) -> DataFrame:
    """Return the trials matching each distinct pair of condition and location expressions.

    A condition expression combines phrases with upper-case ``OR``, ``AND`` and ``NOT``, where
    ``OR`` has the lowest precedence. A phrase matches whole consecutive words, case-insensitively,
    within the title or a single condition, and "cancer" and its synonyms are interchangeable. A
    location expression combines countries or regions with ``OR`` and ``NOT``, where ``NOT``
    excludes trials with any site in that location. A blank expression applies no filter. Quotes
    and brackets around a whole expression are ignored, and brackets that contain no operator are
    treated as literal text.

    Matches have the ``status`` ``found``. A search that uses any other syntax, such as grouping
    with brackets, produces a single row with a null trial key and the status ``unsupported``.

    Searches with identical expressions are deduplicated so that the output does not grow with
    searches times trials. Each row carries their ``first_search_id`` and their count,
    ``n_searches``. Use :func:`join_search_results` to expand to one row per search and trial.
    """
    queries = searches.groupBy(*EXPRESSIONS).agg(
        F.min("search_id").alias("first_search_id"), count("*").alias("n_searches")
    )
    status = when(_is_supported(), FOUND).otherwise(UNSUPPORTED)
    queries = materialize(queries.withColumn("status", status), "searches")
    supported = queries.where(col("status") == FOUND)
    condition_matches = _match_conditions(
        trials, supported.select("query_condition").distinct()
    )
    country_names = split_countries(
        lower_or_empty("location_country"), whole_names=True
    )
    countries = array_union(country_names, lit([_ANYWHERE]))
    join_key = struct("query_condition", "country").alias("site")
    sites = condition_matches.withColumn("countries", countries)
    sites = sites.withColumn("country", explode("countries")).select(
        KEY_COLUMN, join_key, "countries"
    )
    country_lookup = _resolve_search_countries(supported, country_places)
    country_lookup = materialize(
        country_lookup.select(*supported.columns, join_key, "ruled_out"),
        "wanted-countries",
    )
    matches = join_lookup(sites, broadcast_if_small(country_lookup), "site")
    matches = matches.where(~arrays_overlap("countries", "ruled_out"))
    matches = matches.select(
        "first_search_id", "n_searches", *EXPRESSIONS, KEY_COLUMN, "status"
    ).distinct()
    return matches.unionByName(
        queries.where(col("status") != FOUND), allowMissingColumns=True
    )


def join_search_results(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Join searches to their replay results, returning one ``search_id, nct_id`` row per match."""
    return (
        results.dropna(subset=KEY_COLUMN)
        .join(searches, list(EXPRESSIONS))
        .select("search_id", KEY_COLUMN)
    )


def search_result_sizes(searches: DataFrame, results: DataFrame) -> DataFrame:
    """Add each search's matching trial count as ``n_trials``, or null if the search is unsupported."""
    join_key = struct(*EXPRESSIONS).alias("asked")
    counts = results.groupBy(join_key).count()
    return join_lookup(searches.select("*", join_key), counts, "asked", "left").select(
        *searches.columns, when(_is_supported(), zeroifnull("count")).alias("n_trials")
    )


def _strip_outer_brackets(expression: str) -> Column:
    return strip(regexp_replace(strip(expression), _OUTER_BRACKETS, "$1"))


def _is_supported() -> Column:
    def is_flat_expression(text: Column) -> Column:
        has_group = regexp_replace(text, _BRACKETS_AS_TEXT, "").rlike("[()]")
        return ~(has_group & text.rlike(_OPERATOR)) & ~text.rlike(_QUOTED_OPERATOR)

    condition, location = map(_strip_outer_brackets, EXPRESSIONS)
    return (
        is_flat_expression(condition)
        & is_flat_expression(location)
        & ~location.rlike(r"\bAND\b(?!\s+NOT\s)")
    )


def _match_conditions(trials: DataFrame, conditions: DataFrame) -> DataFrame:
    """Match trials to condition expressions, using one required word as the join key."""
    fields = array_append(split(lower_or_empty("condition"), ";"), col("brief_title"))
    trial_texts = trials.select(
        KEY_COLUMN,
        "location_country",
        array_join(transform(fields, _normalize_word_boundaries), "|").alias("text"),
    )
    word_index = trial_texts.withColumn(
        "word", explode(array_distinct(split("text", " ")))
    )

    def contains_phrase(phrase: Column) -> Column:
        return col("text").contains(phrase)

    candidates = join_lookup(
        word_index, broadcast_if_small(_parse_or_clauses(conditions)), "word"
    )
    return candidates.where(
        forall("required", contains_phrase) & ~exists("excluded", contains_phrase)
    )


def _parse_or_clauses(conditions: DataFrame) -> DataFrame:
    """Return one row per ``OR`` clause with its phrases and longest required word (``''`` if none)."""
    terms = split("alternative", r"\s+AND\s+|(?<!\S)(?=NOT\s)")

    def extract_phrases(negated: bool) -> Column:
        selected = F.filter(terms, lambda term: term.rlike(r"\ANOT\s") == negated)
        phrases = transform(
            selected,
            lambda term: _normalize_word_boundaries(
                regexp_replace(term, r"\ANOT\s", "")
            ),
        )
        return array_remove(phrases, "  ")

    clauses = split(_strip_outer_brackets("query_condition"), _OR)
    return (
        conditions.withColumn("alternative", explode(clauses))
        .withColumns(
            {
                "required": extract_phrases(negated=False),
                "excluded": extract_phrases(negated=True),
            }
        )
        .withColumn("word", longest_string(split(array_join("required", ""), " ")))
    )


def _resolve_search_countries(
    searches: DataFrame, country_places: DataFrame
) -> DataFrame:
    """Expand each location clause to lower-cased ``country`` rows, with exclusions in ``ruled_out``."""
    clauses = searches.withColumn(
        "side", explode(split(_strip_outer_brackets("query_location"), _OR))
    )
    places = clauses.select(
        "*", posexplode(split("side", _NOT)).alias("position", "place")
    )
    places = places.withColumn(
        "place", lower(btrim(_strip_outer_brackets("place"), lit('"')))
    )
    region_lookup = country_places.select(
        lower("place").alias("place"), lower("country").alias("country")
    ).where(col("country") != _ANYWHERE)
    region_countries = join_lookup(places, region_lookup.dropna(), "place").drop(
        "place"
    )
    countries = places.withColumnRenamed("place", "country").unionByName(
        region_countries
    )
    country = col("country")
    is_negated = col("position") > 0
    return countries.groupBy(*searches.columns, "side").agg(
        collect_set(when(is_negated, country)).alias("ruled_out"),
        explode(collect_set(when(~is_negated, country))).alias("country"),
    )


def _normalize_word_boundaries(text: Column) -> Column:
    """Delimit words with single spaces for whole-word matching, and normalize cancer synonyms."""
    padded = concat(lit(" "), array_join(words(text), " "), lit(" "))
    return regexp_replace(padded, f" (?:{'|'.join(CANCER_SYNONYMS)})(?= )", " cancer")
