"""Tests for data quality checks and audits. All invalid input is synthetic."""

import pytest

from tests.builders import make_df, make_load_row, make_page, study, trial, values
from trialhouse.operators import audits, quality
from trialhouse.schemas import LOAD_ROWS_SCHEMA, STUDY_PAGES_SCHEMA, TRIALS_SCHEMA

pytestmark = pytest.mark.usefixtures("spark")


def test_exact_duplicates_count_in_column_checks_but_do_not_fail_load():
    keys = [
        (1, 1, "A"),
        (1, 1, "A"),
        (1, 2, "a "),
        (2, 1, "B"),
        (2, 2, "B"),
        *[(3, 1, None)] * 2,
    ]
    load_rows_df = make_df(
        LOAD_ROWS_SCHEMA, [make_load_row(*key, brief_title="") for key in keys]
    )
    null_counts_df = quality.check_not_null(load_rows_df, ["nct_id", "brief_title"])
    assert values(null_counts_df, "column_name", "failures") == [
        ("brief_title", 0),
        ("nct_id", 2),
    ]
    assert values(quality.check_unique(load_rows_df, "nct_id")) == [("A", 2), ("B", 2)]
    expected_violations = [(2, "B", 2, "repeated_key"), (3, None, 1, "null_key")]
    assert values(quality.check_batch_keys(load_rows_df)) == expected_violations
    assert values(audits.key_spelling_audit(load_rows_df)) == [("a ", "A", 1)]


def test_page_chain_audit_detects_incomplete_pagination():
    def make_first_page(load_id, total=2):
        return make_page(
            load_id, 1, {}, envelope={"nextPageToken": "t", "totalCount": total}
        )

    def make_second_page(load_id, **overrides):
        return make_page(load_id, 2, {}, **{"page_token": "t", **overrides})

    cases = [
        (
            [make_first_page(1), make_first_page(1), make_second_page(1)],
            (1, 2, 0, 0, 2, 2, True),
        ),
        ([make_first_page(2)], (2, 1, 0, 1, 1, 2, False)),
        (
            [make_first_page(3), make_second_page(3, page_token="T")],
            (3, 2, 0, 1, 2, 2, False),
        ),
        (
            [make_first_page(4), make_second_page(4, http_status=500)],
            (4, 2, 1, 0, 1, 2, False),
        ),
        (
            [make_first_page(5, total="2"), make_second_page(5)],
            (5, 2, 0, 0, 2, None, False),
        ),
        ([make_second_page(6)], (6, 1, 0, 0, 1, None, False)),
    ]
    pages_df = make_df(
        STUDY_PAGES_SCHEMA, [row for page_rows, _ in cases for row in page_rows]
    )
    assert values(audits.page_chain_audit(pages_df)) == [
        expected for _, expected in cases
    ]


def test_document_shape_audit_distinguishes_null_from_absent():
    nct_ids = ["A", "[1]", "true", 1, 2.5, True, [], {}, None]
    documents = [
        *map(study, nct_ids),
        {},
        None,
        {"protocolSection": {"identificationModule": None}},
    ]
    shapes_df = audits.document_shape_audit(
        make_df(STUDY_PAGES_SCHEMA, [make_page(1, 1, *documents)] * 2)
    )
    nct_id_shapes_df = shapes_df.where("path = 'identificationModule.nctId'")
    assert dict(values(nct_id_shapes_df, "json_type", "n")) == {
        "string": 3,
        "number": 2,
        "boolean": 1,
        "array": 1,
        "object": 1,
        "null": 1,
        "absent": 3,
    }
    assert values(shapes_df.groupBy("path").sum("n"), "sum(n)") == [len(documents)] * 8


def test_country_split_audit_reports_names_split_on_commas():
    country_lists = [
        "Korea, Republic of| Korea, Republic of|Peru",
        "Korea, Republic of|Italy,|,",
        None,
    ]
    trials_df = make_df(
        TRIALS_SCHEMA, [trial("A", location_country=text) for text in country_lists]
    )
    assert values(audits.country_split_audit(trials_df)) == [
        ("Italy,", 1, "Italy", 1),
        ("Korea, Republic of", 1, "Korea", 2),
        ("Korea, Republic of", 2, "Republic of", 2),
    ]
