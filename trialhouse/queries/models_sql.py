"""DuckDB SQL equivalents of the queries in :mod:`trialhouse.queries.models`."""

from trialhouse.queries.sql_fragments import (
    START_MONTH,
    TRIAL_VERSIONS_CTE,
    START_DATE,
    STATUS_LABEL,
    pieces,
    parse_date_sql,
)


def _staging_sql(table: str) -> str:
    return f"""
    SELECT nct_id, coalesce(lower(condition), '') AS condition, brief_title, overall_status,
           study_type, {START_DATE} AS start_date, location_country,
           {parse_date_sql("last_update_post_date")} AS last_update_post_date
    FROM {table}"""


def _cancer_starts_sql(table: str) -> str:
    return f"""
    SELECT {START_MONTH} AS month, count(*) AS trials_started FROM {table}
    WHERE {START_DATE} IS NOT NULL AND contains(lower(condition), 'cancer') GROUP BY ALL"""


def _status_distribution_sql(table: str) -> str:
    return f"SELECT {STATUS_LABEL} AS overall_status, count(*)::INTEGER AS n FROM {table} GROUP BY ALL"


def _starts_by_status_sql(table: str) -> str:
    return f"""
    SELECT {START_MONTH} AS month, {STATUS_LABEL} AS overall_status, count(*)::INTEGER AS trials_started
    FROM {table} WHERE {START_DATE} IS NOT NULL GROUP BY ALL"""


def _country_counts_sql(table: str) -> str:
    return f"""
    SELECT country, count(*)::INTEGER AS n FROM (SELECT unnest({pieces()}) AS country FROM {table})
    WHERE lower(country) <> 'none' GROUP BY ALL"""


def union_marts_sql(table: str) -> str:
    """Build SQL that unions the four marts over ``table`` into (model, month, label, n) rows."""
    return f"""
    SELECT 'cancer_starts_monthly' AS model, month, NULL AS label, trials_started AS n
    FROM ({_cancer_starts_sql(table)})
    UNION ALL SELECT 'status_distribution', NULL, * FROM ({_status_distribution_sql(table)})
    UNION ALL SELECT 'starts_by_status_month', * FROM ({_starts_by_status_sql(table)})
    UNION ALL SELECT 'country_counts', NULL, * FROM ({_country_counts_sql(table)})"""


def _test_results_sql(table: str) -> str:
    not_null_tests = (
        ("stage_trials", _staging_sql, ["nct_id"]),
        ("status_distribution", _status_distribution_sql, ["overall_status", "n"]),
        ("country_counts", _country_counts_sql, ["country", "n"]),
        (
            "starts_by_status_month",
            _starts_by_status_sql,
            ["month", "overall_status", "trials_started"],
        ),
    )
    unique_test_sql = f"""
    SELECT '{table}' AS source, 'stage_trials' AS model, 'nct_id' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM {table}) AS rows_checked, count(nct_id) AS failures
    FROM (SELECT nct_id FROM {table} GROUP BY nct_id HAVING count(*) > 1)"""
    return unique_test_sql + "".join(
        f"""
    UNION ALL SELECT '{table}', '{model_name}', '{column}', 'not_null', count(*),
                     count(*) - count({column}) FROM ({build_model_sql(table)})"""
        for model_name, build_model_sql, columns in not_null_tests
        for column in columns
    )


STAGE_TRIALS = _staging_sql("trials")
CANCER_STARTS_MONTHLY = _cancer_starts_sql("trials")
STATUS_DISTRIBUTION = _status_distribution_sql("trials")
STARTS_BY_STATUS_MONTH = _starts_by_status_sql("trials")
COUNTRY_COUNTS = _country_counts_sql("trials")
EXPLODE_COUNTRIES = f"SELECT nct_id, unnest({pieces()}) AS country FROM trials"
MODELS_BUILD = union_marts_sql("trials")

FILTER_CONDITION = f"""
SELECT * FROM ({STAGE_TRIALS}) WHERE start_date IS NOT NULL AND contains(condition, 'cancer')"""

MODELS_TEST = f"""
SELECT *, failures = 0 AS passed FROM ({_test_results_sql("trials")} UNION ALL {_test_results_sql("load_rows")})"""

STAGED_TABLE_BY_YEAR = f"""
WITH {TRIAL_VERSIONS_CTE}
SELECT *, year(start_date)::INTEGER AS start_year FROM ({_staging_sql("latest")})"""

MARTS_INCREMENTAL_REFRESH = f"""
WITH {TRIAL_VERSIONS_CTE}
SELECT fresh.*, coalesce(earlier.n, 0) AS n_before
FROM ({union_marts_sql("latest")}) AS fresh
LEFT JOIN ({union_marts_sql("trials")}) AS earlier
    ON fresh.model = earlier.model
    AND fresh.month IS NOT DISTINCT FROM earlier.month
    AND fresh.label IS NOT DISTINCT FROM earlier.label"""
