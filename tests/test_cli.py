from pathlib import Path

import pytest

from tests.builders import (
    make_df,
    make_load_row,
    load_run,
    make_page,
    saved_filter,
    study,
    trial,
    values,
    write_inputs,
)
from tests.samples import SAMPLE_TRIALS
from trialhouse.cli import main
from trialhouse.plans.live_marts import IncrementalMarts
from trialhouse.plans.staged_by_year import YearPartitionedStagingTable
from trialhouse.schemas import LOAD_ROWS_SCHEMA, TRIALS_SCHEMA
from trialhouse.sources.tables import scan_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``~`` to the input directory and returns captured output."""
    write_inputs(
        tmp_path,
        trials=SAMPLE_TRIALS,
        load_runs=[load_run(1), load_run(2), load_run(3)],
        study_pages=[
            make_page(1, 1, study("P", extra="found")),
            make_page(2, 1, study(None)),
        ],
        csv_lines=[(3, 1, "C,,,,,,,")],
        load_rows=[make_load_row(4, 1, "R")],
        filter_states=[saved_filter(1)],
    )

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_loading_raw_files_matches_loading_tables(spark, run, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "1_1.json").write_text(make_page(1, 1, study("P"))["body"])
    (tmp_path / "files" / "3.csv").write_text("C,,,,,,,\n")
    for command in ("ingest", "load-csv"):
        run(f"{command} --data-dir ~ --warehouse ~/a")
        run(f"{command} --data-dir ~ --warehouse ~/b --files ~/files")
    run("stream pages --json --landing ~/files --data-dir ~ --state ~/c")
    a, b, c = (
        values(scan_table(spark, f"{tmp_path}/{name}/snapshot", TRIALS_SCHEMA))
        for name in "abc"
    )
    assert len(a) == 2 and b == a and c == a[1:]
    assert "found" in run(
        "widen --data-dir ~ --warehouse ~/a --field more extra string"
    )


def test_exit_status_reflects_model_test_results(run):
    assert "All model tests passed" in run("check-models --snapshot ~/trials.parquet")
    make_df(TRIALS_SCHEMA, [trial("A"), trial("A")]).createOrReplaceTempView("doubled")
    assert "unique(stage_trials.nct_id)" in run(
        "check-models --snapshot doubled", status=1
    )


def test_builds_models_from_catalog_table(spark, run):
    make_df(TRIALS_SCHEMA, SAMPLE_TRIALS).write.saveAsTable("default.six_trials")
    run("build-models --snapshot default.six_trials --database default")
    assert spark.table("default.stage_trials").count() == 6


def test_dashboard_and_export_accept_same_filter_options(spark, run, tmp_path):
    options = "--snapshot ~/trials.parquet --today 2025-01-15 --countries Spain France"
    run(f"dashboard {options} --output ~/view")
    assert values(spark.read.parquet(str(tmp_path / "view" / "listing")), "nct_id") == [
        "E1",
        "E4",
    ]
    assert run(f"export {options} --output ~/export").strip().endswith(".csv")
    assert "nothing was written" in run(
        f"export {options} --search-text zzz --output ~/none"
    )


def test_refreshes_materialized_tables_in_place(spark, run, tmp_path):
    inputs = "--snapshot ~/trials.parquet --rows ~/load_rows.parquet"
    for n_rewritten in (1, 0):
        assert f"Rewrote {n_rewritten} " in run(
            f"refresh-staged {inputs} --state ~/staged"
        )
    assert run("compact ~/staged").count("version=") == 2
    assert (
        YearPartitionedStagingTable(spark, str(tmp_path / "staged")).read().count() == 7
    )
    run(f"refresh-marts {inputs} --state ~/marts")
    statuses = IncrementalMarts(spark, str(tmp_path / "marts")).read()[
        "status_distribution"
    ]
    assert ("unknown", 2) in values(statuses)

    inputs = "--snapshot ~/trials.parquet --filters ~/filter_states.parquet"
    export_dir = (
        run(f"refresh-saved-filters {inputs} --state ~/saved").split("file:")[1].strip()
    )
    assert len(list(Path(export_dir).glob("filter_id=1/*.csv"))) == 1


def test_stream_and_query_commands(run, tmp_path):
    make_df(LOAD_ROWS_SCHEMA, [make_load_row(1, 1, "STREAMED")]).write.parquet(
        str(tmp_path / "landing")
    )
    assert "STREAMED" in run("stream trials --landing ~/landing --state ~/state")
    assert "terminated" in run("query status_facet --data-dir ~")
