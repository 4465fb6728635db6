"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from trialhouse.schemas import ATTRIBUTE_COLUMNS, STUDY_COLUMNS

STUDY_SELECT_LIST = ", ".join(STUDY_COLUMNS)
TRIAL_SELECT_LIST = f"{STUDY_SELECT_LIST}, _loaded_at"
ATTRIBUTES_ARRAY = f"[{', '.join(ATTRIBUTE_COLUMNS)}]"

STATUS_LABEL = "lower(coalesce(overall_status, 'unknown'))"
TYPE = "coalesce(study_type, 'Unknown')"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a valid YYYY-MM-DD string as a date, and yields null otherwise."""
    is_full_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"(CASE WHEN {is_full_date} THEN try_cast({expr} AS DATE) END)"


def strip_whitespace_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def trim_elements_sql(array_expr: str) -> str:
    """Build SQL that trims spaces from each array element and drops empty strings."""
    return f"[trim(item, ' ') FOR item IN {array_expr} IF trim(item, ' ') <> '']"


def pieces(expr: str = "location_country") -> str:
    """Build SQL that splits a country list on pipes, commas and semicolons, as the reports do."""
    return trim_elements_sql(rf"regexp_split_to_array({expr}, '\s*[|,]\s*|;\s*')")


START_DATE = parse_date_sql("start_date")
START_MONTH = f"date_trunc('month', {START_DATE})::DATE"
COUNTRY_NAMES = (
    f"list_distinct({trim_elements_sql("string_split(location_country, '|')")})"
)
HOST_COUNTRIES = f"[host FOR host IN {COUNTRY_NAMES} IF lower(host) <> 'none']"
CONDITIONS = (
    f"list_distinct({trim_elements_sql("string_split(lower(condition), ';')")})"
)

# `sightings` holds each trial's deduplicated rows, numbered in load order by `seq`.
# `latest` holds the latest row per trial.
TRIAL_VERSIONS_CTE = f"""
sightings AS (
    SELECT *, row_number() OVER (
        PARTITION BY nct_id ORDER BY _loaded_at, load_id NULLS FIRST, row_no) AS seq
    FROM (SELECT * FROM trials UNION ALL BY NAME SELECT DISTINCT * FROM load_rows)
    WHERE nct_id IS NOT NULL
),
latest AS (
    SELECT {TRIAL_SELECT_LIST} FROM sightings QUALIFY seq = max(seq) OVER (PARTITION BY nct_id)
)"""

# `parsed` holds the deduplicated pages with their JSON document (null if unreadable).
# `documents` explodes those pages into one row per study.
PAGES_CTE = """
parsed AS (
    SELECT *, CASE WHEN json_type(doc, '$.studies') = 'ARRAY'
                   THEN json_extract(doc, '$.studies[*]') END AS studies
    FROM (
        SELECT DISTINCT load_id, page_no, page_token, http_status,
            CASE WHEN http_status < 400 AND json_valid(body) AND regexp_matches(body, '^\\s*\\{')
                 THEN body END AS doc
        FROM study_pages)
),
documents AS (
    SELECT load_id, page_no, generate_subscripts(studies, 1)::INTEGER AS study_no,
           unnest(studies) AS study
    FROM parsed
)"""
