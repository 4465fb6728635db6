"""Compare queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.builders import values, write_inputs
from tests.comparison import QUERIES, QUERIES_WITH_SQL, assert_matches_sql
from tests.samples import generate_edge_case_tables
from trialhouse.operators.balance import MAX_BROADCAST_ROWS_SETTING
from trialhouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from trialhouse.sources.inputs import read_input


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert assert_matches_sql(spark, name, data_root / "sf0.01") > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_non_default_config(
    spark, configure, awkward_dir, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
            MAX_BROADCAST_ROWS_SETTING: "0",
            MIN_SLICE_ROWS_SETTING: "8",
        }
    )
    assert assert_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name", ["impute_study_type", "predict_early_stop", "trial_topics"]
)
def test_models_score_every_edge_case_trial(spark, awkward_dir, name):
    expected_ids = values(read_input(spark, awkward_dir, "trials"), "nct_id")
    assert [row[0] for row in values(QUERIES[name](spark, awkward_dir))] == expected_ids


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
