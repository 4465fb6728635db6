import csv
import itertools
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    make_df,
    collect_sorted,
    get_executed_plan,
    saved_filter,
    trial,
    values,
)
from tests.samples import SAMPLE_TRIALS, generate_edge_case_tables
from trialhouse.operators import dashboard
from trialhouse.operators.cube import build_cube, slice_cube
from trialhouse.operators.filters import TrialFilter, filter_trials
from trialhouse.operators.marts import status_starts_monthly
from trialhouse.operators.saved_filters import match_saved_filters, search_hit_counts
from trialhouse.operators.staging import stage_trials
from trialhouse.plans import dashboard as jobs
from trialhouse.schemas import FILTER_STATES_SCHEMA, TRIALS_SCHEMA
from trialhouse.sources.csv_files import export_csv

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
TODAY = date(2025, 1, 15)
DATE_RANGE_FILTER = TrialFilter(date(2024, 1, 20), date(2024, 3, 20))


@pytest.fixture
def trials(spark):
    return make_df(TRIALS_SCHEMA, SAMPLE_TRIALS)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize(
    "choices, expected",
    [
        ({}, "E1 E2 E3"),
        ({"whole_end_month": True}, "E1 E2 E3 E4"),
        ({"start_month": date(2024, 4, 1)}, ""),
        (
            {"statuses": [], "study_types": [], "countries": [], "search_text": " "},
            "E1 E2 E3",
        ),
        ({"statuses": ["unknown", "RECRUITING"]}, "E3"),
        ({"statuses": ["", " ", None]}, ""),
        ({"study_types": ["Unknown", "observational"]}, "E3"),
        ({"countries": ["Republic of"]}, "E2"),
        ({"countries": ["Korea, Republic of", " Spain"]}, ""),
        ({"countries": [None]}, ""),
        ({"search_text": " BREAST "}, "E1 E3"),
        ({"search_text": "b_east"}, "E1 E3"),
        ({"search_text": "%"}, "E1 E2 E3"),
        ({"search_text": "\\%"}, "E2"),
        ({"search_text": "\\lung"}, "E2"),
        ({"search_text": "cancer%vaccine"}, ""),
    ],
)
def test_filters(trials, choices, expected):
    assert (
        values(filter_trials(trials, replace(DATE_RANGE_FILTER, **choices)), "nct_id")
        == expected.split()
    )


def test_date_bounds_default_relative_to_today():
    assert TrialFilter().window(TODAY) == (date(2022, 1, 1), date(2025, 1, 1))
    assert TrialFilter(end_month=MARCH).window(TODAY) == (date(2022, 1, 1), MARCH)


def test_saved_filters_match_equivalent_live_filters(spark):
    tables = generate_edge_case_tables(seed=4)
    trials = make_df(TRIALS_SCHEMA, tables["trials"])
    matches = values(
        match_saved_filters(
            trials, make_df(FILTER_STATES_SCHEMA, tables["filter_states"])
        )
    )
    for state in tables["filter_states"]:
        filter_id, today = state.pop("filter_id"), state.pop("as_of")
        live_ids = values(filter_trials(trials, TrialFilter(**state), today), "nct_id")
        assert live_ids == [
            key for matched_filter_id, key in matches if matched_filter_id == filter_id
        ]


@pytest.mark.parametrize("max_inline", [0, 500])
def test_search_hit_counts_match_regex_reference(spark, max_inline):
    def generate_strings(alphabet, lengths):
        return [
            "".join(chars)
            for n in lengths
            for chars in itertools.product(alphabet, repeat=n)
        ]

    def matches(search, text):
        wildcards = {"%": ".*", "_": "."}
        tokens = re.findall(r"\\?.", f"%{search}%")
        pattern = "".join(
            wildcards.get(token, re.escape(token[-1])) for token in tokens
        )
        return re.fullmatch(pattern, text or "", re.DOTALL) is not None

    titles = [None, *generate_strings("a%_\\\n🧬", range(4)), "aaaaa"]
    fields = list(zip(titles, reversed(titles)))
    searches = [*generate_strings("a%_\\", (1, 2, 3)), "aaaa", "🧬_🧬", "."]
    expected = [
        (
            filter_id,
            sum(matches(search, title) for title, _ in fields),
            sum(matches(search, condition) for _, condition in fields),
            sum(
                matches(search, title) or matches(search, condition)
                for title, condition in fields
            ),
        )
        for filter_id, search in enumerate(searches)
    ]
    trials = make_df(
        TRIALS_SCHEMA, [trial("A", brief_title=t, condition=c) for t, c in fields]
    )
    filters = [
        saved_filter(n, search_text=text)
        for n, text in enumerate([*searches, " ", None])
    ]
    assert (
        values(
            search_hit_counts(
                trials, make_df(FILTER_STATES_SCHEMA, filters), max_inline
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_inline", [1, 1000])
def test_default_view_excludes_statuses_missing_from_facet(
    trials, monkeypatch, max_inline
):
    monkeypatch.setattr(jobs, "MAX_INLINE_CHOICES", max_inline)
    view = jobs.build_dashboard(trials, TODAY)
    assert values(view.status_facet) == ["completed", "recruiting", "terminated"]
    assert "Unknown" in values(view.study_type_facet)
    countries = [
        "Portugal",
        "Republic of",
        "France",
        "Korea",
        "Moldova",
        "None",
        "Spain",
    ]
    assert collect_sorted(view.country_facet) == countries
    assert collect_sorted(view.listing, "nct_id") == ["E4", "E2", "E1"]


def test_cleared_selection_or_empty_facet_applies_no_filter(trials):
    cleared = jobs.build_dashboard(trials, TODAY, TrialFilter(statuses=[]))
    assert collect_sorted(cleared.listing, "nct_id") == ["E4", "E3", "E2", "E1"]
    no_statuses = jobs.build_dashboard(trials.where("overall_status IS NULL"), TODAY)
    assert collect_sorted(no_statuses.listing, "nct_id") == ["E3"]


def test_charts_count_all_countries_of_selected_trials(trials):
    view = jobs.build_dashboard(
        trials, TODAY, replace(DATE_RANGE_FILTER, countries=["Portugal"])
    )
    assert values(view.charts) == [
        ("countries", None, "Portugal", 1),
        ("countries", None, "Spain", 1),
        ("month_status", JANUARY, "recruiting", 1),
        ("monthly", JANUARY, None, 1),
        ("status", None, "recruiting", 1),
    ]


def test_pivot_uses_selected_statuses_or_infers_them_from_data(trials):
    monthly_starts = status_starts_monthly(
        stage_trials(filter_trials(trials, DATE_RANGE_FILTER))
    )
    default_pivot = dashboard.status_month_pivot(monthly_starts)
    assert default_pivot.columns == ["month", "completed", "recruiting", "unknown"]
    assert collect_sorted(default_pivot) == [(JANUARY, 1, 1, 0), (MARCH, 0, 0, 1)]
    selected_pivot = dashboard.status_month_pivot(
        monthly_starts, ["unknown", "n.a.", "unknown"]
    )
    assert selected_pivot.columns == ["month", "unknown", "n.a."]
    assert collect_sorted(selected_pivot) == [(JANUARY, 0, 0), (MARCH, 1, 0)]


def test_listing_is_correct_with_more_partitions_than_merge_groups(spark):
    rows = [
        trial(f"T{n:04}", start_date=f"2024-01-{n % 7 + 1:02}") for n in range(2000)
    ]
    listing = dashboard.recent_trials(
        make_df(TRIALS_SCHEMA, rows).repartition(300), k=3
    )
    assert collect_sorted(listing, "nct_id") == ["T0006", "T0013", "T0020"]


def test_trailing_months_skip_gaps(spark):
    monthly = make_df(
        "month date, n int", [(MARCH, 1), (date(2001, 1, 1), 2), (date(2010, 1, 1), 3)]
    )
    assert collect_sorted(dashboard.trailing_months(monthly, 2), "n") == [3, 1]


def test_cube_slices_count_each_trial_once(trials):
    cube = build_cube(stage_trials(trials))
    assert values(slice_cube(cube)) == [4]
    assert values(slice_cube(cube, country="Republic of")) == [1]
    assert values(slice_cube(cube, "month", country="Portugal")) == [
        (JANUARY, 1),
        (MARCH, 1),
    ]
    with pytest.raises(ValueError, match="sponsor"):
        slice_cube(cube, "sponsor")


def test_export_writes_single_sorted_csv_with_minimal_quoting(spark, tmp_path):
    titles = [" a\\b é ", 'say "x", y', "two\nlines", ""]
    rows = [
        trial(f"T{number}", brief_title=title, start_date=f"2024-01-0{number}")
        for number, title in enumerate(titles, 1)
    ]
    listing = dashboard.recent_trials(make_df(TRIALS_SCHEMA, rows).repartition(3))
    path = local(export_csv(listing, str(tmp_path / "export")))
    assert list(path.parent.glob("*.csv")) == [path]
    assert path.read_bytes().decode() == (
        "nct_id,brief_title,overall_status,study_type,start_date,location_country\n"
        "T4,,unknown,Unknown,2024-01-04,\n"
        'T3,"two\nlines",unknown,Unknown,2024-01-03,\n'
        'T2,"say ""x"", y",unknown,Unknown,2024-01-02,\n'
        "T1, a\\b é ,unknown,Unknown,2024-01-01,\n"
    )


def test_empty_listing_writes_no_files(trials, tmp_path):
    assert (
        export_csv(dashboard.recent_trials(trials.limit(0)), str(tmp_path / "export"))
        is None
    )
    assert list(tmp_path.iterdir()) == []


def test_exports_one_sorted_file_per_filter_and_replaces_previous_exports(
    spark, tmp_path
):
    rows = [trial(f"T{n}", start_date=f"2024-01-{n % 28 + 1:02}") for n in range(700)]
    trials = make_df(TRIALS_SCHEMA, rows).repartition(5)
    filters = [saved_filter(1), saved_filter(2), saved_filter(3, search_text="nothing")]
    latest_first = sorted(
        rows, key=lambda row: (-int(row["start_date"][-2:]), row["nct_id"])
    )

    for active_filters, expected_ids in ((filters, [1, 2]), (filters[1:], [2])):
        exports = jobs.export_filter_listings(
            trials, make_df(FILTER_STATES_SCHEMA, active_filters), str(tmp_path)
        )
        files = sorted(map(local, exports.read().inputFiles()))
        assert [path.parent.name for path in files] == [
            f"filter_id={n}" for n in expected_ids
        ]
        for path in files:
            records = list(csv.DictReader(path.read_text().splitlines()))
            assert [r["nct_id"] for r in records] == [
                r["nct_id"] for r in latest_first[:500]
            ]


def test_reading_panels_prunes_partitions_by_filter_id(trials, tmp_path):
    filters = make_df(
        FILTER_STATES_SCHEMA, [saved_filter(1), saved_filter(2, statuses=["completed"])]
    )
    panels = jobs.write_filter_panels(trials, filters, str(tmp_path)).read()
    status_panel = panels.where("filter_id = 2 AND panel = 'status'")
    assert values(status_panel, "label", "n") == [("completed", 1)]
    assert re.search(
        r"PartitionFilters: \[[^]]*filter_id", get_executed_plan(status_panel)
    )
