"""DuckDB SQL equivalents of the queries in :mod:`trialhouse.queries.quality`."""

from trialhouse.operators.audits import DOCUMENT_PATHS
from trialhouse.queries.sql_fragments import (
    PAGES_CTE,
    COUNTRY_NAMES,
    pieces,
    strip_whitespace_sql,
    parse_date_sql,
)
from trialhouse.schemas import STUDY_COLUMNS

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS failures FROM load_rows"
    for name in STUDY_COLUMNS
)

CHECK_UNIQUE = """
SELECT nct_id AS value, count(*) AS n FROM load_rows GROUP BY nct_id HAVING count(nct_id) > 1"""

CHECK_BATCH_KEYS = """
SELECT load_id, nct_id, count(DISTINCT row_no) AS n,
       if(nct_id IS NULL, 'null_key', 'repeated_key') AS violation
FROM load_rows GROUP BY load_id, nct_id HAVING nct_id IS NULL OR n > 1"""

KEY_SPELLING_AUDIT = f"""
SELECT nct_id, upper({strip_whitespace_sql("nct_id")}) AS proper_id, count(DISTINCT load_id) AS n_loads
FROM load_rows WHERE nct_id <> proper_id GROUP BY ALL"""

DATE_QUALITY_AUDIT = f"""
SELECT nct_id, column_name, date_text,
    CASE regexp_replace(coalesce(date_text, ''), '[0-9]', '0', 'g')
        WHEN '' THEN 'missing' WHEN '0000' THEN 'year_only' WHEN '0000-00' THEN 'month_only'
        WHEN '0000-00-00' THEN 'impossible' ELSE 'malformed' END AS problem
FROM trials UNPIVOT INCLUDE NULLS (date_text FOR column_name IN (start_date, last_update_post_date))
WHERE {parse_date_sql("date_text")} IS NULL"""

MONTH_ONLY_STARTS = f"""
SELECT (start_date[:7] || '-01')::DATE AS month,
       count(*) FILTER (length(start_date) = 10) AS counted,
       count(*) FILTER (length(start_date) = 7) AS missed, missed / count(*) AS missed_share
FROM trials
WHERE {parse_date_sql("start_date")} IS NOT NULL OR {parse_date_sql("(start_date || '-01')")} IS NOT NULL
GROUP BY month"""

COUNTRY_SPLIT_AUDIT = f"""
SELECT stored_name, generate_subscripts({pieces("stored_name")}, 1)::INTEGER AS piece_no,
       unnest({pieces("stored_name")}) AS piece, n_trials
FROM (SELECT stored_name, count(*) AS n_trials
      FROM (SELECT unnest({COUNTRY_NAMES}) AS stored_name FROM trials) GROUP BY ALL)
WHERE contains(stored_name, ',') OR contains(stored_name, ';')"""

PAGE_CHAIN_AUDIT = f"""
WITH {PAGES_CTE},
loads AS (
    SELECT page.load_id, count(*) AS n_pages, count(*) - count(page.doc) AS unreadable,
        count(*) FILTER (
            json_type(page.doc, '$.nextPageToken') = 'VARCHAR'
            AND (page.doc ->> 'nextPageToken') NOT IN ('', coalesce(successor.page_token, ''))
        ) AS broken_links,
        coalesce(sum(len(page.studies)), 0)::BIGINT AS n_studies,
        max(try_cast(page.doc ->> 'totalCount' AS BIGINT)) FILTER (
            page.page_no = 1 AND json_type(page.doc, '$.totalCount') IN ('BIGINT', 'UBIGINT')
        ) AS total_count
    FROM parsed AS page
    LEFT JOIN parsed AS successor
        ON successor.load_id = page.load_id AND successor.page_no = page.page_no::BIGINT + 1
    GROUP BY page.load_id
)
SELECT *, unreadable + broken_links = 0 AND n_studies IS NOT DISTINCT FROM total_count AS complete
FROM loads"""

DOCUMENT_SHAPE_AUDIT = f"""
WITH {PAGES_CTE}
SELECT path,
    CASE coalesce(json_type(study, '$.protocolSection.' || path), 'absent')
        WHEN 'absent' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
        ELSE 'number' END AS json_type,
    count(*) AS n
FROM (SELECT study, unnest({list(DOCUMENT_PATHS)}) AS path FROM documents) GROUP BY ALL"""
