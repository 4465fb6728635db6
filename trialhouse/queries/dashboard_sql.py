"""DuckDB reference SQL for the queries in :mod:`trialhouse.queries.dashboard`."""

from trialhouse.queries.sql_fragments import (
    START_MONTH,
    START_DATE,
    STATUS_LABEL,
    TYPE,
    pieces,
    strip_whitespace_sql,
)

_IN_WINDOW = f"{START_DATE} BETWEEN DATE '2022-01-01' AND DATE '2025-01-01'"
_LISTING_COLUMNS = f"""nct_id, brief_title, {STATUS_LABEL} AS overall_status, {TYPE} AS study_type, start_date,
    location_country"""
_SEARCH_TERM = f"lower({strip_whitespace_sql('search_text')})"


def _contains_keyword(keyword: str) -> str:
    return f"(contains(lower(brief_title), '{keyword}') OR contains(lower(condition), '{keyword}'))"


def _matches_search(column: str) -> str:
    return rf"(coalesce(lower({column}), '') ILIKE '%' || {_SEARCH_TERM} || '%' ESCAPE '\')"


def _matches_selection(selection: str, values: str) -> str:
    non_blank_entries = (
        f"[entry FOR entry IN {selection} IF {strip_whitespace_sql('entry')} <> '']"
    )
    return f"(coalesce(len({selection}), 0) = 0 OR list_has_any({non_blank_entries}, {values}))"


def _monthly_starts_sql(keyword: str) -> str:
    return f"""
    SELECT {START_MONTH} AS month, count(*)::INTEGER AS trials_started FROM trials
    WHERE {_IN_WINDOW} AND {_contains_keyword(keyword)} GROUP BY ALL"""


def filter_matches_sql(table: str) -> str:
    """Return SQL that pairs each saved filter's ID with every matching row of ``table``."""
    return f"""
    SELECT filter_id, candidate.*
    FROM filter_states
    JOIN (SELECT *, {START_DATE} AS start_day, {pieces()} AS listed FROM {table}) AS candidate
        ON start_day BETWEEN date_trunc('month', coalesce(start_month, as_of - INTERVAL 36 MONTH))
                         AND date_trunc('month', coalesce(end_month, as_of))
    WHERE {_matches_selection("statuses", f"[{STATUS_LABEL}]")}
      AND {_matches_selection("study_types", f"[{TYPE}]")}
      AND {_matches_selection("countries", "listed")}
      AND (search_text IS NULL OR {_matches_search("brief_title")} OR {_matches_search("condition")})"""


_CHART_PANELS_SQL = f"""
    SELECT filter_id, 'month_status' AS panel, {START_MONTH} AS month, {STATUS_LABEL} AS label, count(*) AS n
    FROM matches GROUP BY ALL
    UNION ALL SELECT filter_id, 'monthly', {START_MONTH}, NULL, count(*) FROM matches GROUP BY ALL
    UNION ALL SELECT filter_id, 'status', NULL, {STATUS_LABEL}, count(*) FROM matches GROUP BY ALL
    UNION ALL SELECT filter_id, 'countries', NULL, country, count(*)
    FROM (SELECT filter_id, unnest({pieces()}) AS country FROM matches) GROUP BY filter_id, country
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, country) <= 20"""

STATUS_FACET = f"""
SELECT DISTINCT lower(overall_status) AS s FROM trials WHERE {strip_whitespace_sql("overall_status")} <> ''"""

STUDY_TYPE_FACET = (
    f"SELECT DISTINCT {TYPE} AS t FROM trials WHERE {strip_whitespace_sql(TYPE)} <> ''"
)

COUNTRY_FACET = f"""
SELECT c FROM (SELECT unnest({pieces()}) AS c FROM trials)
GROUP BY c ORDER BY count(*) DESC, c LIMIT 50"""

DASHBOARD_REFRESH = f"""
WITH offered_statuses AS ({STATUS_FACET}), offered_types AS ({STUDY_TYPE_FACET}),
matches AS (
    SELECT 0 AS filter_id, * FROM trials
    WHERE {_IN_WINDOW}
      AND ({STATUS_LABEL} IN (FROM offered_statuses) OR NOT EXISTS (FROM offered_statuses))
      AND ({TYPE} IN (FROM offered_types) OR NOT EXISTS (FROM offered_types))
)
SELECT panel, month, label, n FROM ({_CHART_PANELS_SQL})
UNION ALL SELECT 'status_facet', NULL, s, NULL FROM offered_statuses
UNION ALL SELECT 'study_type_facet', NULL, t, NULL FROM offered_types
UNION ALL SELECT 'country_facet', NULL, c, NULL FROM ({COUNTRY_FACET})
UNION ALL (
    SELECT 'listing', NULL, nct_id, NULL FROM matches ORDER BY start_date DESC, nct_id LIMIT 500)"""

FILTER_START_WINDOW = f"SELECT * FROM trials WHERE {_IN_WINDOW}"
FILTER_STATUS = (
    f"SELECT * FROM trials WHERE {STATUS_LABEL} IN ('recruiting', 'not_yet_recruiting')"
)
FILTER_STUDY_TYPE = f"SELECT * FROM trials WHERE {TYPE} IN ('OBSERVATIONAL', 'Unknown')"
FILTER_COUNTRIES = (
    f"SELECT * FROM trials WHERE list_has_any({pieces()}, ['Portugal', 'Spain'])"
)

SEARCH_TEXT = """
SELECT * FROM trials
WHERE regexp_matches(lower(brief_title), '(?s)phase .+lung')
   OR regexp_matches(lower(condition), '(?s)phase .+lung')"""

FILTER_TRIALS = f"""
SELECT * FROM trials
WHERE {_IN_WINDOW}
  AND {STATUS_LABEL} IN ('recruiting', 'completed')
  AND {TYPE} IN ('INTERVENTIONAL', 'Unknown')
  AND list_has_any({pieces()}, ['Portugal', 'Spain', 'Korea'])
  AND {_contains_keyword("breast")}"""

FILTERED_STARTS_MONTHLY = _monthly_starts_sql("immunotherapy")
TRAILING_MONTHS = f"{_monthly_starts_sql('melanoma')} ORDER BY month DESC LIMIT 24"

FILTERED_STATUS_COUNTS = f"""
SELECT {STATUS_LABEL} AS overall_status, count(*)::INTEGER AS n FROM trials
WHERE {_IN_WINDOW} AND {TYPE} IN ('INTERVENTIONAL', 'Unknown') GROUP BY ALL"""

FILTERED_STATUS_STARTS_MONTHLY = f"""
SELECT {START_MONTH} AS month, {STATUS_LABEL} AS overall_status, count(*)::INTEGER AS trials_started
FROM trials WHERE {_IN_WINDOW} AND {STATUS_LABEL} IN ('recruiting', 'completed', 'unknown')
GROUP BY ALL"""

_PIVOT_STATUSES = (
    "active_not_recruiting",
    "completed",
    "recruiting",
    "terminated",
    "unknown",
)
_PIVOT_COLUMNS = ", ".join(
    f"count(*) FILTER ({STATUS_LABEL} = '{status}') AS \"{status}\""
    for status in _PIVOT_STATUSES
)
STATUS_MONTH_PIVOT = f"""
SELECT {START_MONTH} AS month, {_PIVOT_COLUMNS} FROM trials
WHERE {_IN_WINDOW} AND {STATUS_LABEL} IN {_PIVOT_STATUSES} GROUP BY ALL"""

TOP_COUNTRIES = f"""
SELECT country, count(*)::INTEGER AS n FROM (
    SELECT unnest({pieces()}) AS country FROM trials
    WHERE {_IN_WINDOW} AND list_has_any({pieces()}, ['Portugal', 'Korea']))
GROUP BY country ORDER BY n DESC, country LIMIT 20"""

RECENT_TRIALS = f"""
SELECT {_LISTING_COLUMNS} FROM trials WHERE {_IN_WINDOW} ORDER BY start_date DESC, nct_id LIMIT 500"""

LISTING_EXPORT_CSV = rf"""
SELECT nullif(COLUMNS(*), '') AS "\0" FROM (
    SELECT {_LISTING_COLUMNS} FROM trials WHERE {_IN_WINDOW} AND {_contains_keyword("cancer")}
    ORDER BY start_date DESC, nct_id LIMIT 500)"""

DASHBOARD_CUBE = f"""
SELECT month, overall_status, study_type, country, count(DISTINCT nct_id) AS n FROM (
    SELECT nct_id, {START_MONTH} AS month, {STATUS_LABEL} AS overall_status, {TYPE} AS study_type,
           unnest(if(len({pieces()}) > 0, {pieces()}, [''])) AS country
    FROM trials WHERE {START_DATE} IS NOT NULL)
GROUP BY CUBE (month, overall_status, study_type, country) HAVING n > 0"""

SAVED_FILTER_MATCHES = f"SELECT filter_id, nct_id FROM ({filter_matches_sql('trials')})"
SAVED_FILTER_PANELS = (
    f"WITH matches AS ({filter_matches_sql('trials')}) {_CHART_PANELS_SQL}"
)

SAVED_FILTER_EXPORTS = rf"""
SELECT filter_id, nullif(COLUMNS(* EXCLUDE filter_id), '') AS "\0" FROM (
    SELECT filter_id, {_LISTING_COLUMNS} FROM ({filter_matches_sql("trials")})
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY start_date DESC, nct_id) <= 500)"""

SEARCH_HIT_COUNTS = f"""
SELECT filter_id,
    (SELECT count(*) FROM trials WHERE {_matches_search("brief_title")}) AS title_hits,
    (SELECT count(*) FROM trials WHERE {_matches_search("condition")}) AS condition_hits,
    (SELECT count(*) FROM trials WHERE {_matches_search("brief_title")} OR {_matches_search("condition")})
        AS hits
FROM filter_states WHERE {_SEARCH_TERM} <> ''"""
