"""Tests for parsing API pages and CSV records. All malformed input is synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import udf

from tests.builders import (
    day,
    make_df,
    collect_sorted,
    load_run,
    make_page,
    get_executed_plan,
    study,
    values,
    write_inputs,
)
from trialhouse.operators import flatten, pages
from trialhouse.operators.csv_records import parse_csv_records
from trialhouse.schemas import LOAD_RUNS_SCHEMA, STUDY_COLUMNS, STUDY_PAGES_SCHEMA
from trialhouse.sources.inputs import read_input

pytestmark = pytest.mark.usefixtures("spark")


def studies(*documents):
    return pages.explode_studies(
        pages.parse_pages(make_df(STUDY_PAGES_SCHEMA, [make_page(1, 1, *documents)]))
    )


def parse_csv(texts) -> list[tuple]:
    return collect_sorted(
        parse_csv_records(make_df("csv_text string", [(text,) for text in texts]))
    )


def test_extracts_fields_as_untrimmed_strings():
    modules = {
        "statusModule": {"overallStatus": " Open "},
        "designModule": {"studyType": 7},
    }
    fields_df = flatten.extract_fields(studies(study(" n1", "Title\n", **modules)))
    columns = ("nct_id", "brief_title", "overall_status", "study_type")
    assert values(fields_df, *columns) == [(" n1", "Title\n", " Open ", "7")]


def test_non_string_dates_become_null():
    dates = ["2020-05", "2020", 2020, None, ["2020-01-01"], True]
    documents = [
        study(
            "A",
            statusModule={
                "startDateStruct": {"date": value},
                "lastUpdateSubmitDate": value,
            },
        )
        for value in dates
    ]
    dates_df = flatten.extract_date_text(studies(*documents))
    expected = ["2020-05", "2020", None, None, None, None]
    assert (
        collect_sorted(dates_df, "start_date")
        == collect_sorted(dates_df, "last_update_post_date")
        == expected
    )


def test_flattens_conditions_to_string():
    cases = [
        (["B", "", None, "A", "B", " "], "B; A; B;  "),
        ([1, False, {"a": 1}], '1; false; {"a":1}'),
        (["🧬" * 1200], "🧬" * 1000),
        *[(text, text) for text in ("Melanoma", "0", "false", "{}")],
        (True, "true"),
        (2.5, "2.5"),
        *[
            (empty_value, None)
            for empty_value in ([], None, {}, False, 0, 0.0, "", [""])
        ],
    ]
    documents = [
        study("A", conditionsModule={"conditions": value}) for value, _ in cases
    ]
    flattened_df = flatten.flatten_studies(studies(*documents))
    assert collect_sorted(flattened_df, "condition") == [
        expected for _, expected in cases
    ]


def test_countries_are_trimmed_deduplicated_and_sorted_by_code_point():
    names = ["\tSpain ", "𝛼", "ｚ", "Åland", "Spain", "spain", " ", None, 5]
    sites = [{"country": name} for name in names] + [
        "junk",
        None,
        {},
        [{"country": "Peru"}],
    ]
    location_values = [sites, {"country": "Peru"}, [], None]
    documents = [
        study("A", contactsLocationsModule={"locations": value})
        for value in location_values
    ]
    countries = collect_sorted(
        flatten.flatten_studies(studies(*documents)), "location_country"
    )
    assert countries == ["5|Spain|spain|Åland|ｚ|𝛼", None, None, None]


def test_empty_documents_flatten_to_null_rows_without_shuffle():
    documents = [
        {},
        None,
        3,
        [],
        {"protocolSection": "x"},
        study("", "", statusModule=None),
    ]
    flattened_df = flatten.flatten_studies(studies(*documents))
    assert collect_sorted(flattened_df, *STUDY_COLUMNS) == [(None,) * 8] * len(
        documents
    )
    assert "Exchange" not in get_executed_plan(flattened_df)


def test_duplicate_json_keys_use_last_value():
    study_json = (
        '{"protocolSection": {"identificationModule": {"nctId": "A", "nctId": "B"}}}'
    )
    pages_df = make_df(
        STUDY_PAGES_SCHEMA,
        [make_page(1, 1, body=f'{{"studies": [{{}}], "studies": [{study_json}]}}')],
    )
    assert values(
        flatten.flatten_pages(pages_df, make_df(LOAD_RUNS_SCHEMA, [load_run(1)])),
        "nct_id",
    ) == ["B"]


def test_unreadable_pages_are_skipped_and_reported():
    valid_body = make_page(1, 1, study("A"))["body"]
    bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body + "x",
        valid_body + valid_body,
        f"{valid_body},1",
        f"[{valid_body}]",
    ]
    bodies += [
        valid_body + "]",
        valid_body.replace('"', "'"),
        '{"a": NaN}',
        '{"a": 1,}',
        "null",
    ]
    page_rows = [
        make_page(1, page_no, body=body) for page_no, body in enumerate(bodies, 3)
    ]
    page_rows += [
        make_page(1, 1, study("A"), http_status=None),
        make_page(1, 2, study("A"), http_status=400),
    ]
    inputs = make_df(STUDY_PAGES_SCHEMA, page_rows * 2), make_df(
        LOAD_RUNS_SCHEMA, [load_run(1)]
    )
    scan = pages.scan_study_pages(*inputs)
    assert scan.studies.isEmpty()
    assert values(scan.unreadable) == values(pages.find_unreadable_pages(*inputs))
    problems = collect_sorted(
        pages.find_unreadable_pages(*inputs).orderBy("page_no"), "problem"
    )
    assert problems == ["no_response", "http_error"] + ["invalid_json"] * len(bodies)


def test_scan_applies_max_pages_limit():
    expected_counts = {
        None: 3,
        "": 3,
        "0": 1,
        "1": 1,
        "002": 2,
        " 1": 3,
        "1\n": 3,
        "-1": 3,
        "9" * 25: 3,
    }
    runs = [
        load_run(load_id, max_pages=limit)
        for load_id, limit in enumerate(expected_counts)
    ]
    load_ids_with_unknown = range(len(runs) + 1)
    page_rows = [
        make_page(load_id, page_no, study("A"))
        for load_id in load_ids_with_unknown
        for page_no in (1, 2, 3)
    ]
    studies_df = pages.scan_study_pages(
        make_df(STUDY_PAGES_SCHEMA, page_rows), make_df(LOAD_RUNS_SCHEMA, runs)
    ).studies
    assert values(studies_df.groupBy("load_id").count()) == list(
        enumerate(expected_counts.values())
    )


def test_filter_pages_for_runs_includes_late_arriving_pages(spark, tmp_path):
    page_rows = [
        make_page(1, 1),
        make_page(2, 1),
        make_page(2, 2, landed_at=day(9.5)),
        make_page(3, 1),
        make_page(20, 1),
    ]
    pages_df = read_input(
        spark, write_inputs(tmp_path, study_pages=page_rows), "study_pages"
    )
    filtered_df = pages.filter_pages_for_runs(
        pages_df,
        pages.summarize_landed_runs(pages_df, make_df(LOAD_RUNS_SCHEMA, [load_run(2)])),
    )
    assert values(filtered_df, "load_id", "page_no") == [(2, 1), (2, 2)]
    assert "GreaterThanOrEqual(landed_at" in get_executed_plan(filtered_df)
    runs_without_pages = pages.summarize_landed_runs(
        pages_df, make_df(LOAD_RUNS_SCHEMA, [load_run(4)])
    )
    assert pages.filter_pages_for_runs(pages_df, runs_without_pages).isEmpty()


def test_scan_preserves_documents_and_deduplicates_pages():
    documents = [
        study("A", "é\n🧬", other={"x": [1.5, None]}),
        study("A"),
        None,
        "text",
    ]
    pages_df = make_df(STUDY_PAGES_SCHEMA, [make_page(1, 1, *documents)] * 2)
    scan = pages.scan_study_pages(pages_df, make_df(LOAD_RUNS_SCHEMA, [load_run(1)]))
    studies_df = scan.studies.orderBy("study_no")
    assert [
        json.loads(text) for text in collect_sorted(studies_df, "study")
    ] == documents
    assert collect_sorted(studies_df, "nct_id") == ["A", "A", None, None]


def test_scan_parses_each_eligible_page_once_and_shuffles_only_duplicates(
    spark, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = pages.parse_marked
    counting_udf = udf(lambda body: parse_count.add(1) or body)
    monkeypatch.setattr(
        pages, "parse_marked", lambda body: original_parse(counting_udf(body))
    )
    page_rows = [
        make_page(1, 1, study("A")),
        *[make_page(1, 2, body="{")] * 3,
        make_page(1, 3),
        make_page(2, 1),
    ]
    inputs = make_df(STUDY_PAGES_SCHEMA, page_rows), make_df(
        LOAD_RUNS_SCHEMA, [load_run(1, max_pages="2")]
    )
    scan = pages.scan_study_pages(*inputs)
    assert (values(scan.studies, "nct_id"), values(scan.unreadable, "page_no")) == (
        ["A"],
        [2],
    )
    assert parse_count.value == 2
    unique_plan, duplicates_plan = get_executed_plan(
        pages.select_eligible_pages(*inputs)
    ).split("SortAggregate", 1)
    assert "hashpartitioning" not in unique_plan
    assert re.search(
        r"hashpartitioning\(load_id#\w+, page_no#\w+, \d+\)", duplicates_plan
    )


def test_well_formed_csv_records_round_trip():
    rng = random.Random(0)
    alphabet = [
        "a",
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\\",
        "#",
        "\t",
        "🧬",
        "'",
        chr(0xFEFF),
    ] * 8
    alphabet += [chr(0), chr(0xFFFF)]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in STUDY_COLUMNS]
        for _ in range(3000)
    ]
    records.append(['a"' * 200_000] * 8)

    def encode_field(text: str) -> str:
        should_quote = any(char in text for char in '",\r\n') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    parsed = parse_csv(",".join(map(encode_field, record)) for record in records)
    assert parsed == [(True, *(text or None for text in record)) for record in records]


def test_malformed_csv_records_parse_to_nulls():
    other_fields = ",b,c,d,e,f,g,h"
    texts = [
        None,
        "",
        "a,b",
        f"a{other_fields},i",
        f'"a{other_fields}',
        f'a"a{other_fields}',
        f'"a"a{other_fields}',
        f"a{other_fields}\n",
    ]
    assert parse_csv(texts) == [(False, *(None,) * 8)] * len(texts)
