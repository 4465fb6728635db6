"""DuckDB SQL equivalents of the exact queries in :mod:`trialhouse.queries.insights`."""

from trialhouse.queries.sql_fragments import CONDITIONS, HOST_COUNTRIES, START_MONTH

_STARTS_CTE = f"""
starts AS (
    SELECT unnest({HOST_COUNTRIES}) AS country, date_diff('month', DATE '2022-01-01', {START_MONTH}) AS started
    FROM trials WHERE {START_MONTH} IS NOT NULL
)"""


def _month_from_index(index_expr: str) -> str:
    return f"(DATE '2022-01-01' + to_months({index_expr}::INTEGER))::DATE AS month"


def _cooccurrence_ctes(array_expr: str) -> str:
    """Build the CTEs ``totals`` (count per name) and ``pairs`` (each pair in both directions)."""
    return f"""
mentions AS (SELECT nct_id, unnest({array_expr}) AS name FROM trials),
totals AS (SELECT name, count(*) AS n FROM mentions GROUP BY name),
pairs AS (
    SELECT a, b, shared, total_a.n + total_b.n - shared AS either
    FROM (SELECT one.name AS a, other.name AS b, count(*) AS shared
          FROM mentions AS one JOIN mentions AS other USING (nct_id)
          WHERE one.name <> other.name GROUP BY ALL)
    JOIN totals AS total_a ON total_a.name = a JOIN totals AS total_b ON total_b.name = b
)"""


STARTS_TREND_BY_COUNTRY = f"""
WITH {_STARTS_CTE}
SELECT country, {_month_from_index("x")}, count(*) FILTER (started = x) AS trials_started,
       count(*) FILTER (x - started BETWEEN 0 AND 11) AS last_12_months,
       last_12_months / nullif(count(*) FILTER (x - started BETWEEN 12 AND 23), 0) AS growth
FROM (SELECT *, unnest(range(36)) AS x FROM starts) GROUP BY country, x"""

FORECAST_MONTHLY_STARTS = f"""
WITH {_STARTS_CTE},
series AS (
    SELECT country, x, count(*) FILTER (started = x) AS y
    FROM (SELECT *, unnest(range(36)) AS x FROM starts WHERE started BETWEEN 0 AND 35) GROUP BY ALL
),
fits AS (
    SELECT country, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM series GROUP BY country
)
SELECT country, {_month_from_index("x")}, greatest(intercept + slope * x, 0) AS forecast
FROM (SELECT *, unnest(range(36, 48)) AS x FROM fits)"""

TOP_CONDITIONS_BY_COUNTRY = f"""
WITH hosted AS (SELECT nct_id, unnest({HOST_COUNTRIES}) AS country FROM trials),
studied AS (SELECT nct_id, unnest({CONDITIONS}) AS condition FROM trials),
totals AS (SELECT country, count(*) AS total FROM hosted GROUP BY country)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, condition)::INTEGER AS rank,
       condition, count(*) AS n_trials, count(*) / total AS share
FROM hosted JOIN studied USING (nct_id) JOIN totals USING (country)
GROUP BY country, condition, total QUALIFY rank <= 10"""

COUNTRY_PAIRS = f"""
WITH {_cooccurrence_ctes(HOST_COUNTRIES)}
SELECT a AS country_a, b AS country_b, shared AS shared_trials, shared / either AS overlap
FROM pairs WHERE a < b"""

COUNTRY_CENTRALITY = f"""
WITH RECURSIVE {_cooccurrence_ctes(HOST_COUNTRIES)},
nodes AS MATERIALIZED (
    SELECT a AS country, count(*) AS partners, sum(shared)::BIGINT AS strength FROM pairs GROUP BY a
),
arcs AS MATERIALIZED (
    SELECT a, b, shared / strength AS share, (SELECT 0.15::DOUBLE / count(*) FROM nodes) AS base
    FROM pairs JOIN nodes ON country = a
),
walk(step, country, score) AS (
    SELECT 0, country, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, b, base + 0.85 * sum(score * share) FROM walk JOIN arcs ON country = a
    WHERE step < 200 GROUP BY step, b, base
)
SELECT country, partners, strength, score FROM nodes JOIN walk USING (country) WHERE step = 200"""

CONDITION_GROUPS = f"""
WITH RECURSIVE {_cooccurrence_ctes(CONDITIONS)},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE shared >= 2 AND 10 * shared >= either),
reach(name, reached) AS (
    SELECT name, name FROM totals UNION SELECT name, b FROM reach JOIN links ON reached = a
)
SELECT name AS condition, n AS n_trials, min(reached) AS group_name,
       count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach JOIN totals USING (name) GROUP BY name, n"""
