from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_df,
    make_load_row,
    load_run,
    make_page,
    saved_filter,
    study,
    values,
    write_inputs,
)
from tests.comparison import run_sql, sorted_rows, get_reference_sql
from tests.samples import generate_edge_case_tables
from trialhouse.schemas import LOAD_ROWS_SCHEMA, STUDY_PAGES_SCHEMA
from trialhouse.sources.buckets import BUCKET_COUNT_CONF_KEY
from trialhouse.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from trialhouse.sources.tables import VersionedTable
from trialhouse.streaming.alerts import FilterAlerts
from trialhouse.streaming.pages import PageIngest
from trialhouse.streaming.status_feed import StatusFeed
from trialhouse.streaming.trials import StatusMonthMart, TrialUpsert
from trialhouse.streaming.volume import LoadVolume

JOBS = {
    "stream_ingest_pages": (PageIngest, "load_runs"),
    "stream_upsert_trials": (TrialUpsert, "trials"),
    "stream_status_month_mart": (StatusMonthMart, "trials"),
    "stream_status_changes": (StatusFeed, None),
    "stream_load_volume": (LoadVolume, None),
    "stream_filter_alerts": (FilterAlerts, "filter_states"),
}


def create_job(spark, name, path, data_dir):
    job_cls, side_input = JOBS[name]
    if side_input == "trials":
        return job_cls(spark, path, read_input(spark, data_dir, side_input))
    return (
        job_cls(spark, path, input_path(data_dir, side_input))
        if side_input
        else job_cls(spark, path)
    )


def write_stream_input(directory, schema, rows) -> str:
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_after_out_of_order_input_restart_and_replay(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=5)
    data_dir = write_inputs(tmp_path / "tables", **tables)
    state_dir = str(tmp_path / "state")
    source_table = "study_pages" if name == "stream_ingest_pages" else "load_rows"
    chunks = [tables[source_table][start::3] for start in range(3)]
    landing_dir = write_stream_input(
        tmp_path / "landing", INPUT_SCHEMAS[source_table], chunks[0]
    )

    failing_job = create_job(spark, name, state_dir, data_dir)
    original_process = failing_job.process

    def fail_before_checkpoint_commit(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("stopped")

    monkeypatch.setattr(failing_job, "process", fail_before_checkpoint_commit)
    with pytest.raises(Exception, match="stopped"):
        failing_job.catch_up(landing_dir)

    for chunk in (chunks[1], chunks[2] + chunks[0][:20]):
        write_stream_input(tmp_path / "landing", INPUT_SCHEMAS[source_table], chunk)
    resumed_job = create_job(spark, name, state_dir, data_dir)
    resumed_job.catch_up(landing_dir, max_batch_bytes=1)
    assert sorted_rows(resumed_job.result().toArrow()) == sorted_rows(
        run_sql(get_reference_sql(name), data_dir)
    )


def test_page_ingest_deduplicates_pages_and_quarantines_invalid_records(
    spark, tmp_path
):
    runs_path = input_path(write_inputs(tmp_path, load_runs=[load_run(1)]), "load_runs")
    pages = [
        make_page(1, 1, study("A", "x"), {}, study("A", "y")),
        make_page(1, 2, body=None),
        make_page(1, 3),
    ]
    pages.append(make_page(2, 7, study("B")))
    job = PageIngest(spark, str(tmp_path / "state"), runs_path)
    landing_dir = write_stream_input(
        tmp_path / "landing", STUDY_PAGES_SCHEMA, pages * 2
    )
    job.catch_up(landing_dir)
    job.catch_up(landing_dir)
    job.process(make_df(STUDY_PAGES_SCHEMA, pages), batch_id=0)
    assert values(job.result(), "brief_title") == ["y"]
    assert values(job.log.read(), "brief_title") == ["x", "y"]
    quarantined = values(job.set_aside.read(), "reason", "page_no", "study_no")
    assert quarantined == [("null_key", 1, 2), ("unreadable", 2, None)]
    assert set(values(job.pending.read(), "load_id", "page_no")) == {(2, 7)}


def test_pending_page_is_ingested_once_its_run_is_registered(spark, tmp_path):
    job = PageIngest(spark, str(tmp_path / "state"), input_path(tmp_path, "load_runs"))
    steps = [
        (
            [1],
            [
                make_page(1, 1, study("A")),
                make_page(2, 1, study("B")),
                make_page(4, 1, study("D")),
            ],
            "A",
        ),
        ([1, 2, 3], [make_page(1, 1, study("A")), make_page(3, 1, study("C"))], "ABC"),
        ([1, 2, 3, 4], [], "ABCD"),
    ]
    for registered_load_ids, pages, expected in steps:
        write_inputs(tmp_path, load_runs=map(load_run, registered_load_ids))
        if pages:
            write_stream_input(tmp_path / "landing", STUDY_PAGES_SCHEMA, pages)
        job.catch_up(str(tmp_path / "landing"))
        assert (
            values(job.result(), "nct_id")
            == values(job.log.read(), "nct_id")
            == list(expected)
        )
    assert job.pending.read().isEmpty()


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_status_month_mart", ["counted_trials"]),
        ("stream_status_changes", ["log", "entries"]),
        ("stream_filter_alerts", ["alerts"]),
    ],
)
def test_single_row_batch_scans_under_ten_percent_of_state(
    spark, configure, tmp_path, name, tables
):
    configure({BUCKET_COUNT_CONF_KEY: "16"})
    data_dir = write_inputs(
        tmp_path / "tables", filter_states=map(saved_filter, range(20))
    )
    job = create_job(spark, name, str(tmp_path), data_dir)
    initial_rows = [
        make_load_row(1, n, f"K{n}", start_date="2024-05-09") for n in range(2000)
    ]
    job.process(make_df(LOAD_ROWS_SCHEMA, initial_rows), 0)
    bucket = spark.sql("SELECT pmod(hash('K7'), 16)").first()[0]
    for table in tables:
        files = tmp_path.glob(f"{table}/*/part*")
        row_counts = {file: pq.read_metadata(file).num_rows for file in files}
        other_bucket_files = [
            file for file in row_counts if f"_{bucket:05d}." not in file.name
        ]
        assert sum(row_counts[file] for file in other_bucket_files) > 0.9 * sum(
            row_counts.values()
        )
        for file in other_bucket_files:
            # Corrupt the file so that the test fails if it is read.
            file.write_text("not Parquet")
    updated_row = make_load_row(0, 1, "K7", start_date="2024-06-01", overall_status="x")
    job.process(make_df(LOAD_ROWS_SCHEMA, [updated_row]), 1)


def test_load_volume_reads_only_day_partitions_in_batch(spark, tmp_path):
    job = LoadVolume(spark, str(tmp_path))
    job.process(
        make_df(
            LOAD_ROWS_SCHEMA, [make_load_row(load_id, 1, "A") for load_id in range(5)]
        ),
        0,
    )
    partition_dirs = sorted(tmp_path.glob("seen/*/day=*"))
    assert len(partition_dirs) == 5
    for file in (
        file for directory in partition_dirs[1:-1] for file in directory.glob("part*")
    ):
        # Corrupt the file so that the test fails if it is read.
        file.write_text("not Parquet")
    job.process(
        make_df(
            LOAD_ROWS_SCHEMA,
            [make_load_row(0, 2, "B", landed=4), make_load_row(4, 1, "A")],
        ),
        1,
    )
    hourly_counts = values(job.result(), "hour_start", "n_rows", "late_rows")
    assert [row[1:] for row in hourly_counts] == [
        (2, 1),
        (1, 0),
        (1, 0),
        (1, 0),
        (1, 0),
    ]


def test_load_volume_resumes_from_unpartitioned_state(spark, tmp_path):
    previous_job = LoadVolume(spark, str(tmp_path / "earlier"))
    previous_job.process(make_df(LOAD_ROWS_SCHEMA, [make_load_row(1, 1, "A")]), 0)
    unpartitioned = VersionedTable(
        spark, f"{tmp_path}/seen", previous_job.seen.schema.removesuffix(", day int")
    )
    unpartitioned.append(previous_job.seen.read(), 0)
    job = LoadVolume(spark, str(tmp_path))
    job.process(make_df(LOAD_ROWS_SCHEMA, [make_load_row(1, 2, "B")]), 1)
    assert values(job.result(), "n_rows") == [2]


def test_page_ingest_accepts_duplicate_json_keys(spark, configure, tmp_path):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    runs_path = input_path(write_inputs(tmp_path, load_runs=[load_run(1)]), "load_runs")
    body = '{"studies": [], ' + make_page(1, 1, study("A"))["body"][1:]
    job = PageIngest(spark, str(tmp_path / "state"), runs_path)
    job.catch_up(
        write_stream_input(
            tmp_path / "landing", STUDY_PAGES_SCHEMA, [make_page(1, 1, body=body)]
        )
    )
    assert values(job.result(), "nct_id") == ["A"]


def test_trial_upsert_ignores_stale_rows_and_quarantines_null_keys(spark, tmp_path):
    job = TrialUpsert(spark, str(tmp_path))
    job.process(
        make_df(
            LOAD_ROWS_SCHEMA, [make_load_row(2, 1, "A"), make_load_row(2, 2, None)]
        ),
        0,
    )
    job.process(
        make_df(LOAD_ROWS_SCHEMA, [make_load_row(1, 1, "A", brief_title="late")]), 1
    )
    assert values(job.result(), "nct_id", "brief_title") == [("A", None)]
    assert values(job.set_aside.read(), "load_id", "row_no") == [(2, 2)]


def test_status_month_mart_drops_groups_with_zero_count(spark, tmp_path):
    job = StatusMonthMart(spark, str(tmp_path))
    job.process(
        make_df(LOAD_ROWS_SCHEMA, [make_load_row(1, 1, "A", start_date="2024-05-09")]),
        0,
    )
    assert values(job.result()) == [(date(2024, 5, 1), "unknown", 1)]
    job.process(
        make_df(LOAD_ROWS_SCHEMA, [make_load_row(2, 1, "A", start_date="2024-05")]), 1
    )
    assert values(job.result()) == []


def test_late_rows_insert_update_and_retract_status_changes(spark, tmp_path):
    job = StatusFeed(spark, str(tmp_path))
    steps = [
        ({10: "a", 11: "a", 20: "b"}, [(20, "a", "b")]),
        ({15: "c"}, [(15, "a", "c"), (20, "c", "b")]),
        ({17: "B"}, [(15, "a", "c"), (17, "c", "b")]),
        ({5: "z"}, [(10, "z", "a"), (15, "a", "c"), (17, "c", "b")]),
    ]
    for batch_id, (statuses, expected) in enumerate(steps):
        rows = [
            make_load_row(load_id, 1, "A", overall_status=statuses[load_id])
            for load_id in statuses
        ]
        job.process(make_df(LOAD_ROWS_SCHEMA, rows), batch_id)
        assert values(job.result(), "load_id", "from_status", "to_status") == expected
