"""DuckDB SQL equivalents of the queries in :mod:`trialhouse.queries.ingestion`."""

from trialhouse.queries.models_sql import union_marts_sql
from trialhouse.queries.sql_fragments import (
    PAGES_CTE,
    TRIAL_VERSIONS_CTE,
    STUDY_SELECT_LIST,
    TRIAL_SELECT_LIST,
    strip_whitespace_sql,
)
from trialhouse.schemas import STUDY_COLUMNS


def _json_text(path: str) -> str:
    return f"json_extract_string(study, '$.protocolSection.{path}')"


def _json_type(path: str) -> str:
    return f"json_type(study, '$.protocolSection.{path}')"


def _json_string_or_null(path: str) -> str:
    return f"CASE WHEN {_json_type(path)} = 'VARCHAR' THEN nullif({_json_text(path)}, '') END"


def bad_keys(batch_table: str) -> str:
    return f"""
    SELECT load_id, if(count(nct_id) < count(*), 'null_key', 'repeated_key') AS reason
    FROM {batch_table} GROUP BY load_id HAVING count(DISTINCT nct_id) < count(*)"""


def _rejected_loads_sql(batch_table: str, unreadable_query: str) -> str:
    return f"""
    SELECT DISTINCT load_id, 'unreadable' AS reason FROM ({unreadable_query})
    UNION ALL SELECT * FROM ({bad_keys(batch_table)}) WHERE load_id NOT IN ({unreadable_query})"""


def upsert_sql(batch_table: str, rejected_table: str) -> str:
    return f"""
    SELECT {TRIAL_SELECT_LIST} FROM (
        SELECT {TRIAL_SELECT_LIST}, NULL AS load_id FROM trials
        UNION ALL SELECT {TRIAL_SELECT_LIST}, load_id FROM {batch_table} ANTI JOIN {rejected_table} USING (load_id))
    QUALIFY row_number() OVER (
        PARTITION BY nct_id ORDER BY load_id IS NULL, _loaded_at DESC, load_id DESC) = 1"""


_CONDITIONS_PATH = "conditionsModule.conditions"

PAGE_LOAD_CTES = f"""{PAGES_CTE},
counted AS (
    SELECT load_id, page_no, http_status, doc IS NOT NULL AS readable, loaded_at AS _loaded_at
    FROM parsed JOIN load_runs USING (load_id)
    WHERE NOT coalesce(regexp_full_match(max_pages, '[0-9]+'), false)
       OR page_no <= greatest(try_cast(max_pages AS DOUBLE), 1)
),
scanned AS (
    SELECT *, nullif({_json_text("identificationModule.nctId")}, '') AS nct_id,
        CASE WHEN {_json_type(_CONDITIONS_PATH)} = 'ARRAY' THEN {_json_text(f"{_CONDITIONS_PATH}[*]")}
             WHEN {_json_type(_CONDITIONS_PATH)} = 'VARCHAR'
               OR {_json_text(_CONDITIONS_PATH)} NOT IN ('{{}}', 'false', '0', '0.0')
             THEN [{_json_text(_CONDITIONS_PATH)}] END AS items,
        {_json_text("contactsLocationsModule.locations[*].country")} AS sites
    FROM documents JOIN counted USING (load_id, page_no)
),
flat AS (
    SELECT load_id, page_no, study_no, _loaded_at, nct_id,
        nullif(left(array_to_string([x FOR x IN items IF x <> ''], '; '), 1000), '') AS condition,
        nullif({_json_text("identificationModule.briefTitle")}, '') AS brief_title,
        nullif({_json_text("statusModule.overallStatus")}, '') AS overall_status,
        nullif({_json_text("designModule.studyType")}, '') AS study_type,
        {_json_string_or_null("statusModule.startDateStruct.date")} AS start_date,
        nullif(array_to_string(list_sort(list_distinct(
            [nullif({strip_whitespace_sql("site")}, '') FOR site IN sites])), '|'), '') AS location_country,
        {_json_string_or_null("statusModule.lastUpdateSubmitDate")} AS last_update_post_date
    FROM scanned
),
rejected_pages AS ({_rejected_loads_sql("flat", "SELECT load_id FROM counted WHERE NOT readable")})"""

_CSV_RECORD_PATTERN = (
    "^" + ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(STUDY_COLUMNS)) + "$"
)
_CSV_FIELDS = ", ".join(
    f"""nullif(if(starts_with(raw.{name}, '"'), replace(raw.{name}[2:-2], '""', '"'), raw.{name}),
               '') AS {name}"""
    for name in STUDY_COLUMNS
)
CSV_LOAD_CTES = f"""
records AS (
    SELECT load_id, line_no,
           coalesce(regexp_matches(csv_text, '{_CSV_RECORD_PATTERN}'), false) AS well_formed, {_CSV_FIELDS}
    FROM (SELECT DISTINCT *, regexp_extract(csv_text, '{_CSV_RECORD_PATTERN}', {list(STUDY_COLUMNS)}) AS raw
          FROM csv_lines)
),
timed AS (SELECT records.*, loaded_at AS _loaded_at FROM records JOIN load_runs USING (load_id)),
rejected_csv AS ({_rejected_loads_sql("timed", "SELECT load_id FROM timed WHERE NOT well_formed")})"""

SCAN_STUDY_PAGES = f"""
WITH {PAGE_LOAD_CTES} SELECT load_id, page_no, study_no, nct_id, study::VARCHAR AS study FROM scanned"""

UNREADABLE_PAGES = f"""
WITH {PAGE_LOAD_CTES}
SELECT load_id, page_no, http_status,
       CASE WHEN http_status < 400 THEN 'invalid_json'
            WHEN http_status >= 400 THEN 'http_error' ELSE 'no_response' END AS problem
FROM counted WHERE NOT readable"""

FLATTEN_STUDIES = f"WITH {PAGE_LOAD_CTES} SELECT load_id, page_no, study_no, {STUDY_SELECT_LIST} FROM flat"

LOAD_CSV_BATCH = f"WITH {CSV_LOAD_CTES} SELECT * FROM records"

REJECTED_LOADS = f"""
WITH {PAGE_LOAD_CTES}, {CSV_LOAD_CTES}
SELECT 'pages' AS form, * FROM rejected_pages
UNION ALL SELECT 'csv', * FROM rejected_csv
UNION ALL SELECT 'rows', * FROM ({bad_keys("(SELECT DISTINCT * FROM load_rows)")})"""

SEARCH_HEALTH = f"""
SELECT search_id, count(*) AS n_loads, count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (refused) AS n_rejected, max(loaded_at) FILTER (NOT refused) AS last_good_at,
       last(refused ORDER BY loaded_at, load_id) AS failing
FROM (SELECT *, load_id IN (SELECT load_id FROM ({REJECTED_LOADS})) AS refused FROM load_runs)
GROUP BY search_id"""

DAILY_INGEST = f"WITH {PAGE_LOAD_CTES} {upsert_sql('flat', 'rejected_pages')}"

_ENROLLMENT_COUNT_PATH = "designModule.enrollmentInfo.count"
BACKFILL_STUDY_FIELDS = f"""
WITH {PAGE_LOAD_CTES},
sources AS (
    SELECT nct_id, {_json_string_or_null("statusModule.startDateStruct.type")} AS start_date_type,
        {_json_string_or_null("sponsorCollaboratorsModule.leadSponsor.name")} AS lead_sponsor,
        CASE WHEN {_json_type(_ENROLLMENT_COUNT_PATH)} IN ('BIGINT', 'UBIGINT')
             THEN try_cast({_json_text(_ENROLLMENT_COUNT_PATH)} AS BIGINT) END AS enrollment
    FROM scanned ANTI JOIN rejected_pages USING (load_id)
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY _loaded_at DESC, load_id DESC) = 1
)
SELECT * FROM ({upsert_sql("flat", "rejected_pages")}) LEFT JOIN sources USING (nct_id)"""

INGEST_TO_MARTS = f"WITH ingested AS ({DAILY_INGEST}) {union_marts_sql('ingested')}"

INGEST_RESTART = f"""
WITH {PAGE_LOAD_CTES},
first_rows AS (
    SELECT load_id
    FROM flat ANTI JOIN rejected_pages USING (load_id) ANTI JOIN trials USING (nct_id)
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY _loaded_at, load_id) = 1
),
sizes AS (
    SELECT load_id, n_pages,
           (SELECT count(*) FROM flat WHERE flat.load_id = fetched.load_id) AS n_studies,
           (SELECT count(*) FROM first_rows WHERE first_rows.load_id = fetched.load_id) AS inserted
    FROM (SELECT load_id, count(*) AS n_pages FROM counted GROUP BY load_id) AS fetched
)
SELECT load_id, n_pages, n_studies,
       CASE WHEN reason = 'unreadable' THEN 'fetch_failed' WHEN reason IS NOT NULL THEN 'bad_keys'
            WHEN n_studies = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
       inserted, if(reason IS NULL, n_studies - inserted, 0) AS updated
FROM sizes LEFT JOIN rejected_pages USING (load_id)"""

CSV_LOAD_UPSERT = f"WITH {CSV_LOAD_CTES} {upsert_sql('timed', 'rejected_csv')}"

BATCH_UPSERT = f"""
WITH batch AS (SELECT DISTINCT * FROM load_rows), rejected AS ({bad_keys("batch")})
{upsert_sql("batch", "rejected")}"""

SNAPSHOT_REBUILD = f"WITH {TRIAL_VERSIONS_CTE} SELECT * FROM latest"
WAREHOUSE_PUBLISH = SNAPSHOT_REBUILD
