"""Test trends, graph algorithms and sketches against Python, NumPy and SQL reference results."""

import math
import random
from datetime import date

import numpy as np
import pytest

from tests.builders import make_df, make_load_row, trial, values, write_inputs
from tests.comparison import run_sql
from tests.samples import generate_edge_case_tables
from trialhouse.operators import associations, graphs, sketches, trends
from trialhouse.queries import insights
from trialhouse.queries.sql_fragments import (
    CONDITIONS,
    STATUS_LABEL,
    pieces,
    parse_date_sql,
)
from trialhouse.schemas import LOAD_ROWS_SCHEMA, TRIALS_SCHEMA

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=6)
    )


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def make_trials_starting_on(country: str, *start_dates: str) -> list[dict]:
    return [
        trial("A", start_date=start_date, location_country=country)
        for start_date in start_dates
    ]


def test_trend_fills_missing_months_and_uses_two_year_lookback():
    rows = make_trials_starting_on(
        "Peru|Peru", "2020-01-31", "2020-02-01", "2021-02-01", "2022-01-31"
    )
    rows += make_trials_starting_on("Chad", "1990-01-01") + make_trials_starting_on(
        "Mali", "2022-01"
    )
    january = date(2022, 1, 1)
    february = date(2022, 2, 1)
    assert values(
        trends.starts_trend_by_country(make_df(TRIALS_SCHEMA, rows), january, 2)
    ) == [
        ("Chad", january, 0, 0, None),
        ("Chad", february, 0, 0, None),
        ("Peru", january, 1, 2, 2.0),
        ("Peru", february, 0, 1, 1.0),
    ]


@pytest.mark.parametrize("counts", [[1, 0, 4, 0, 2, 9], [9, 5, 5, 0, 4, 2]])
def test_forecast_matches_least_squares_fit_clipped_at_zero(counts):
    start_dates = [
        f"2022-{month:02}-28" for month, n in enumerate(counts, 1) for _ in range(n)
    ]
    trials_df = make_df(
        TRIALS_SCHEMA,
        make_trials_starting_on("Peru", "2021-12-31", "2022-07-01", *start_dates),
    )
    forecast = values(
        trends.forecast_monthly_starts(trials_df, date(2022, 1, 1), 6, horizon=3)
    )
    linear_forecast = np.polyval(np.polyfit(range(6), counts, 1), [6, 7, 8])
    assert [row[1].month for row in forecast] == [7, 8, 9]
    assert [row[2] for row in forecast] == pytest.approx(np.maximum(linear_forecast, 0))


def test_connected_components_on_path_star_and_random_graphs():
    rng = random.Random(0)
    path_nodes = rng.sample(range(300), 300)
    edges = (
        list(zip(path_nodes, path_nodes[1:]))
        + [(999, leaf) for leaf in range(800, 900)]
        + [(5, 5)]
    )
    edges += [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(140)
    ] * 2
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        values(graphs.connected_components(make_df("a int, b int", edges))) == expected
    )


def test_condition_clustering_ten_percent_threshold_is_inclusive():
    condition_lists = (
        ["a; B; b"] * 2 + ["a"] * 18 + ["c; d"] * 2 + ["c"] * 19 + ["e; f", None]
    )
    condition_lists += ["z; y", "y; z", "y; x", "x; y"]
    clusters_df = associations.cluster_conditions(
        make_df(TRIALS_SCHEMA, [trial("A", condition=c) for c in condition_lists])
    )
    assert values(clusters_df) == [
        ("a", 20, "a", 2),
        ("b", 2, "a", 2),
        ("c", 21, "c", 1),
        ("d", 2, "d", 1),
        ("e", 1, "e", 1),
        ("f", 1, "f", 1),
        ("x", 2, "x", 3),
        ("y", 4, "x", 3),
        ("z", 2, "x", 3),
    ]


def test_pagerank_matches_closed_form_solution():
    edges = [
        (0, 1, 5),
        (0, 2, 1),
        (1, 2, 2),
        (2, 3, 1),
        (0, 3, 4),
        (1, 3, 3),
        (4, 5, 7),
    ]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.linalg.solve(
        np.eye(6) - 0.85 * weights / weights.sum(0), np.full(6, 0.15 / 6)
    )
    ranks_df = graphs.weighted_pagerank(make_df("a int, b int, weight bigint", edges))
    expected = np.column_stack([range(6), (weights > 0).sum(0), weights.sum(0), scores])
    np.testing.assert_allclose(values(ranks_df), expected, rtol=1e-11)


def test_approx_distinct_trial_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT country, month, count(DISTINCT nct_id) FROM (
            SELECT nct_id, unnest({pieces()}) AS country,
                   date_trunc('month', _loaded_at)::DATE AS month
            FROM load_rows WHERE nct_id IS NOT NULL)
        GROUP BY country, ROLLUP (month)"""
    exact_counts = {
        (country, month): n for country, month, n in run_exact_query(sql, data_dir)
    }
    estimates = values(insights.approx_trials_per_country(spark, data_dir))
    assert len(estimates) == len(exact_counts) > 0
    for country, month, estimate in estimates:
        assert estimate >= 1
        assert estimate == pytest.approx(exact_counts[country, month], rel=0.05, abs=2)


def test_sketches_are_mergeable_across_loads():
    def build_sketches(keys):
        rows = [make_load_row(1, 1, key, location_country="Peru") for key in keys]
        return sketches.build_coverage_sketches(make_df(LOAD_ROWS_SCHEMA, rows))

    coverage_df = sketches.estimate_coverage(
        build_sketches(["", "A"]).union(build_sketches(["A", "B"]))
    )
    assert values(coverage_df) == [("Peru", None, 3), ("Peru", date(2025, 1, 1), 3)]


def test_age_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""
        SELECT {STATUS_LABEL}, list(age ORDER BY age)
        FROM (SELECT *, _loaded_at::DATE - {parse_date_sql("last_update_post_date")} AS age FROM load_rows)
        WHERE age IS NOT NULL GROUP BY ALL"""
    ages_by_status = dict(run_exact_query(sql, data_dir))
    estimates = values(insights.approx_update_age_quantiles(spark, data_dir))
    assert len(estimates) == len(ages_by_status) > 0
    for status, n, *quantiles in estimates:
        assert n == len(ages_by_status[status])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n)
            assert estimate in ages_by_status[status][max(min_rank - 1, 0) : max_rank]


def assert_frequent_conditions(
    estimates: list[tuple], exact_counts: dict[str, int], total: int
):
    reported_conditions = {condition for condition, _, _ in estimates}
    assert (
        reported_conditions
        >= {name for name, n in exact_counts.items() if n >= 0.005 * total}
        != set()
    )
    for condition, estimate, total_mentions in estimates:
        assert total_mentions == total
        assert exact_counts[condition] >= 0.004 * total
        assert abs(estimate - exact_counts[condition]) <= 0.001 * total


def test_frequent_conditions_are_within_error_bounds(spark, data_dir):
    sql = f"SELECT c, count(*) FROM (SELECT unnest({CONDITIONS}) AS c FROM load_rows) GROUP BY c"
    exact_counts = dict(run_exact_query(sql, data_dir))
    estimates = values(insights.approx_frequent_conditions(spark, data_dir))
    assert_frequent_conditions(estimates, exact_counts, sum(exact_counts.values()))


def test_frequent_conditions_when_cardinality_exceeds_sketch_capacity(spark):
    condition_expr = """CASE WHEN id % 1000 < 300 THEN 'common' WHEN id % 1000 < 305 THEN 'just enough'
                        WHEN id % 1000 < 308 THEN 'too rare' ELSE string(id) END AS condition"""
    df = spark.range(600_000, numPartitions=4).selectExpr(condition_expr)
    exact_counts = {"common": 180_000, "just enough": 3_000, "too rare": 1_800}
    assert_frequent_conditions(
        values(sketches.find_frequent_conditions(df)), exact_counts, 600_000
    )
