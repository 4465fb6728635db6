"""Tests for ingesting raw landed files. All truncated and malformed files are synthetic."""

import json

import pytest

from tests.builders import make_page, values
from trialhouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from trialhouse.plans.bulk_load import import_csv_files
from trialhouse.schemas import LOAD_RUNS_SCHEMA, TRIALS_SCHEMA
from trialhouse.sources.landed_files import read_csv_files


def save(directory, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def response(*studies, token=None) -> str:
    body = make_page(0, 0, *studies, envelope={"nextPageToken": token})["body"]
    return json.dumps(json.loads(body), indent=1, ensure_ascii=False)


def test_reads_multiline_csv_records_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": "500", MIN_SLICE_ROWS_SETTING: "50"}
    )
    records = [
        f'K{n},"a ""b""{"\r\n\n" * (n % 4)}é", {n} ,,,,,' for n in range(200)
    ] + [""]
    input_dir = save(tmp_path, {"7.csv": "".join(f"{record}\n" for record in records)})
    expected = [(7, row_no, record) for row_no, record in enumerate(records, 1)]
    assert values(read_csv_files(spark, input_dir)) == expected
