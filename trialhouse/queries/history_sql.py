"""DuckDB SQL equivalents of the queries in :mod:`trialhouse.queries.history`."""

from trialhouse.queries.sql_fragments import (
    ATTRIBUTES_ARRAY,
    TRIAL_VERSIONS_CTE,
    STATUS_LABEL,
    TRIAL_SELECT_LIST,
    parse_date_sql,
)
from trialhouse.schemas import ATTRIBUTE_COLUMNS

_TRIAL_WINDOW_SPEC = "PARTITION BY nct_id ORDER BY seq"

TRIAL_HISTORY = f"""
WITH {TRIAL_VERSIONS_CTE},
marked AS (
    SELECT *, {ATTRIBUTES_ARRAY} IS DISTINCT FROM lag({ATTRIBUTES_ARRAY}) OVER ({_TRIAL_WINDOW_SPEC}) AS starts FROM sightings
),
numbered AS (SELECT *, (count_if(starts) OVER ({_TRIAL_WINDOW_SPEC}))::INTEGER AS version_no FROM marked),
versions AS (
    SELECT nct_id, version_no, {", ".join(ATTRIBUTE_COLUMNS)}, min(_loaded_at) AS valid_from,
           count(*) AS n_rows
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE n_rows,
       lead(valid_from) OVER (PARTITION BY nct_id ORDER BY version_no) AS valid_to, n_rows
FROM versions"""

SNAPSHOT_AS_OF = f"""
WITH {TRIAL_VERSIONS_CTE}
SELECT {TRIAL_SELECT_LIST} FROM sightings
WHERE greatest(_loaded_at, landed_at) <= TIMESTAMPTZ '2025-02-15 12:00:00+00'
QUALIFY seq = max(seq) OVER (PARTITION BY nct_id)"""

SNAPSHOT_DIFF = f"""
WITH {TRIAL_VERSIONS_CTE},
fields AS (
    SELECT nct_id, stored IS NULL AS is_new, unnest({list(ATTRIBUTE_COLUMNS)}) AS column_name,
           unnest(stored) AS old_value, unnest({ATTRIBUTES_ARRAY}) AS new_value
    FROM latest LEFT JOIN (SELECT nct_id, {ATTRIBUTES_ARRAY} AS stored FROM trials) USING (nct_id)
)
SELECT nct_id, column_name,
       CASE WHEN is_new THEN 'inserted' WHEN old_value IS NULL THEN 'filled'
            WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change,
       old_value, new_value
FROM fields WHERE old_value IS DISTINCT FROM new_value"""

LOAD_CHANGE_COUNTS = f"""
WITH {TRIAL_VERSIONS_CTE},
compared AS (
    SELECT load_id, row_no, seq,
           {ATTRIBUTES_ARRAY} IS NOT DISTINCT FROM lag({ATTRIBUTES_ARRAY}) OVER ({_TRIAL_WINDOW_SPEC}) AS same
    FROM sightings
)
SELECT load_id, count(*) FILTER (seq = 1) AS inserted,
       count(*) FILTER (seq > 1 AND NOT same) AS changed, count(*) FILTER (same) AS unchanged,
       count(*) FILTER (seq IS NULL) AS keyless
FROM (SELECT DISTINCT load_id, row_no FROM load_rows) LEFT JOIN compared USING (load_id, row_no)
GROUP BY load_id"""

STALE_OVERWRITES = f"""
WITH {TRIAL_VERSIONS_CTE}
SELECT load_id, row_no, nct_id, delivered_date,
       max(delivered_date) OVER ({_TRIAL_WINDOW_SPEC}) AS newest_before
FROM (SELECT *, {parse_date_sql("last_update_post_date")} AS delivered_date FROM sightings)
QUALIFY load_id IS NOT NULL AND delivered_date < newest_before"""

STATUS_TRANSITIONS = f"""
WITH {TRIAL_VERSIONS_CTE}
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT nct_id) AS n_trials
FROM (SELECT nct_id, lag({STATUS_LABEL}) OVER ({_TRIAL_WINDOW_SPEC}) AS from_status, {STATUS_LABEL} AS to_status
      FROM sightings)
WHERE from_status <> to_status GROUP BY ALL"""

STATUS_DURATIONS = f"""
WITH {TRIAL_VERSIONS_CTE},
beginnings AS (
    SELECT nct_id, seq, {STATUS_LABEL} AS status, floor(epoch(_loaded_at)) AS began FROM sightings
    QUALIFY status IS DISTINCT FROM lag(status) OVER ({_TRIAL_WINDOW_SPEC})
)
SELECT status AS overall_status, count(*) AS n_spells, count(ended) AS n_ended,
       avg(ended - began) / 86400 AS mean_days
FROM (SELECT *, lead(began) OVER ({_TRIAL_WINDOW_SPEC}) AS ended FROM beginnings) GROUP BY status"""

DAILY_STATUS_COUNTS = f"""
WITH {TRIAL_VERSIONS_CTE},
dated AS (SELECT *, (_loaded_at AT TIME ZONE 'UTC')::DATE AS since FROM sightings),
spans AS (SELECT *, lead(since) OVER ({_TRIAL_WINDOW_SPEC}) AS replaced_on FROM dated),
days AS (SELECT DATE '2025-01-01' + range::INTEGER AS day FROM range(90))
SELECT day, {STATUS_LABEL} AS overall_status, count(*) AS n
FROM days JOIN spans ON since <= day AND day < coalesce(replaced_on, DATE '9999-12-31')
GROUP BY ALL"""

VANISHED_TRIALS = """
WITH loads AS (
    SELECT *, row_number() OVER (
        PARTITION BY search_id ORDER BY loaded_at DESC, load_id DESC) - 1 AS later
    FROM load_runs WHERE load_id IN (SELECT load_id FROM load_rows)
)
SELECT search_id, nct_id, arg_min(loaded_at, later) AS last_seen_at, min(later) AS loads_missed
FROM load_rows JOIN loads USING (load_id)
WHERE nct_id IS NOT NULL GROUP BY search_id, nct_id HAVING loads_missed > 0"""
