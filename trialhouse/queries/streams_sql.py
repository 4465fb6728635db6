"""DuckDB SQL that reproduces the final results of :mod:`trialhouse.queries.streams`."""

from trialhouse.queries.dashboard_sql import filter_matches_sql
from trialhouse.queries.ingestion_sql import PAGE_LOAD_CTES, SNAPSHOT_REBUILD
from trialhouse.queries.sql_fragments import (
    START_MONTH,
    TRIAL_VERSIONS_CTE,
    START_DATE,
    STATUS_LABEL,
    TRIAL_SELECT_LIST,
)

STREAM_INGEST_PAGES = f"""
WITH {PAGE_LOAD_CTES}
SELECT {TRIAL_SELECT_LIST} FROM flat WHERE nct_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nct_id ORDER BY _loaded_at DESC, load_id DESC, page_no DESC, study_no DESC) = 1"""

STREAM_UPSERT_TRIALS = SNAPSHOT_REBUILD

STREAM_STATUS_MONTH_MART = f"""
WITH {TRIAL_VERSIONS_CTE}
SELECT {START_MONTH} AS month, {STATUS_LABEL} AS overall_status, count(*)::INTEGER AS trials_started
FROM latest WHERE {START_DATE} IS NOT NULL GROUP BY ALL"""

STREAM_STATUS_CHANGES = f"""
SELECT load_id, row_no, nct_id,
       lag({STATUS_LABEL}) OVER (PARTITION BY nct_id ORDER BY _loaded_at, load_id, row_no) AS from_status,
       {STATUS_LABEL} AS to_status, _loaded_at AS changed_at
FROM (SELECT DISTINCT * FROM load_rows WHERE nct_id IS NOT NULL)
QUALIFY from_status <> to_status"""

STREAM_LOAD_VOLUME = """
SELECT date_trunc('hour', _loaded_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_rows, count(DISTINCT load_id) AS n_loads, count(*) - count(nct_id) AS keyless,
       count(*) FILTER (landed_at > _loaded_at + INTERVAL 1 HOUR) AS late_rows
FROM (SELECT DISTINCT * FROM load_rows) GROUP BY ALL"""

STREAM_FILTER_ALERTS = f"""
SELECT filter_id, nct_id, min(landed_at) AS first_landed_at FROM ({filter_matches_sql("load_rows")})
WHERE nct_id IS NOT NULL GROUP BY ALL"""
