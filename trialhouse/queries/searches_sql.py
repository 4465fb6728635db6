"""DuckDB SQL equivalents of the queries in :mod:`trialhouse.queries.searches`, where expressible."""

from trialhouse.queries.sql_fragments import STUDY_SELECT_LIST

SELECT_COHORT = f"""
WITH wanted AS (
    SELECT country FROM country_places WHERE place IN ('Portugal', 'Europe')
    UNION VALUES ('Portugal'), ('Europe')
)
SELECT DISTINCT load_id, row_no, {STUDY_SELECT_LIST} FROM load_rows
WHERE (contains(lower(brief_title), 'cancer') OR contains(lower(condition), 'cancer'))
  AND list_has_any(string_split(location_country, '|'), (SELECT list(country) FROM wanted))"""
