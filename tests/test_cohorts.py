import re

import pytest

from tests.builders import make_df, make_load_row, load_run, trial, values
from trialhouse.operators import cohorts
from trialhouse.queries.searches import registry_search_replay, search_result_sizes
from trialhouse.schemas import (
    COUNTRY_PLACES_SCHEMA,
    LOAD_ROWS_SCHEMA,
    LOAD_RUNS_SCHEMA,
    TRIALS_SCHEMA,
)
from trialhouse.sources.inputs import read_input

SEARCHES_SCHEMA = "search_id bigint, query_condition string, query_location string"


@pytest.fixture
def places(spark):
    country_places = [
        ("Spain", "Europe"),
        ("Spain", "Europe"),
        (None, "Europe"),
        ("Peru", None),
    ]
    return make_df(COUNTRY_PLACES_SCHEMA, country_places)


@pytest.mark.parametrize("max_inline", [0, 10])
def test_select_cohort_deduplicates_matching_rows(places, monkeypatch, max_inline):
    monkeypatch.setattr(cohorts, "MAX_INLINE_COUNTRIES", max_inline)
    locations = ["Portugal|Spain", " Spain", "Spain,Peru", "Europe", "Peru", None]
    rows = [
        make_load_row(
            1, row_no, None, condition="PreCancerous", location_country=countries
        )
        for row_no, countries in enumerate(locations)
    ]
    assert values(
        cohorts.select_cohort(make_df(LOAD_ROWS_SCHEMA, rows * 2), places), "row_no"
    ) == [0, 3]
    assert cohorts.select_cohort(
        make_df(LOAD_ROWS_SCHEMA, rows), places, term="c_ncer"
    ).isEmpty()


def test_saved_search_uses_latest_non_null_parameters(spark):
    runs = [
        load_run(1, query_condition="old", query_location="Peru"),
        load_run(2, query_condition="new"),
        load_run(3),
        load_run(4, search_id=2),
    ]
    searches = cohorts.get_saved_searches(make_df(LOAD_RUNS_SCHEMA, runs))
    assert values(searches) == [(1, "new", "Peru"), (2, "cancer", "Portugal OR Europe")]


def test_search_expressions(places):
    trials = [
        trial("A", condition="Oral Cancer; Lung Cancer", location_country="Peru|Spain"),
        trial(
            "B",
            condition="Head and Neck Neoplasms",
            location_country="Korea, Republic of",
        ),
        trial(
            "C", brief_title="Behavioral study of LUNG-cancer", location_country="spain"
        ),
        trial("D", condition="Lung; Cancer"),
        trial("E"),
    ]
    expected = {
        ("oral", ""): "A",
        ("lung cancer", ""): "AC",
        ("head and neck", ""): "B",
        ("neck tumor", ""): "B",
        ("lung AND cancer", ""): "ACD",
        ("oral OR neck OR oral", ""): "AB",
        ("cancer NOT lung", ""): "B",
        ("neck OR lung AND NOT oral", ""): "BCD",
        ("NOT cancer", ""): "E",
        (" ", ""): "ABCDE",
        ("cancer", "Europe"): "AC",
        ("cancer", "Peru OR Europe OR Korea, Republic of"): "ABC",
        ("cancer", "Korea"): "",
        ("cancer", "(Peru OR Europe)"): "AC",
        ("cancer", "Europe NOT Peru"): "C",
        ("cancer", "Peru AND NOT Europe OR NOT Spain"): "BD",
        ("cancer", '"Peru"'): "A",
        ("oral (cancer) OR neck", ""): "AB",
        ('("lung cancer" OR neck)', ""): "ABC",
    }
    queries = [*expected, ("oral", "")]
    searches = make_df(
        SEARCHES_SCHEMA,
        [(search_id, *query) for search_id, query in enumerate(queries)],
    )
    replayed = cohorts.replay_searches(searches, make_df(TRIALS_SCHEMA, trials), places)
    actual = values(cohorts.join_search_results(searches, replayed))
    assert actual == [
        (search_id, key)
        for search_id, query in enumerate(queries)
        for key in expected[query]
    ]
    sizes = values(
        cohorts.search_result_sizes(searches, replayed), "search_id", "n_trials"
    )
    assert sizes == [
        (search_id, len(expected[query])) for search_id, query in enumerate(queries)
    ]
    assert values(replayed.where("n_searches > 1")) == [
        (0, 2, "oral", "", "A", "found")
    ]


def test_replay_flags_unsupported_searches(places):
    country = "Virgin Islands (U.S.)"
    trials = make_df(
        TRIALS_SCHEMA, [trial("A", condition="Lung (Left)", location_country=country)]
    )
    queries = [
        ("(lung OR neck) AND left", ""),
        ("", "Peru AND Spain"),
        ("lung (left)", country),
    ]
    queries.append(('"lung" OR "HEAD AND NECK"', ""))
    searches = make_df(
        SEARCHES_SCHEMA,
        [(search_id, *query) for search_id, query in enumerate(queries)],
    )
    replayed = cohorts.replay_searches(searches, trials, places)
    expected = [
        (n, *(("A", "found") if n == 2 else (None, "unsupported"))) for n in range(4)
    ]
    assert values(replayed, "first_search_id", "nct_id", "status") == expected
    sizes = cohorts.search_result_sizes(searches, replayed)
    assert values(sizes, "search_id", "n_trials") == [
        (0, None),
        (1, None),
        (2, 1),
        (3, None),
    ]


def test_replayed_searches_match_full_scan_of_sample_trials(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    country_places = values(read_input(spark, data_dir, "country_places"))
    columns = ("nct_id", "brief_title", "condition", "location_country")
    trials = values(read_input(spark, data_dir, "trials").fillna(""), *columns)

    def matches_search(phrase, location, title, conditions, countries):
        query_places = location.split(" OR ")
        expanded_places = query_places + [
            country for country, place in country_places if place in query_places
        ]
        trial_countries = {name.strip(" ").lower() for name in countries.split("|")}
        pattern = r"(?<![^\W_])" + r"[\W_]+".join(phrase.split()) + r"(?![^\W_])"
        pattern = pattern.replace(
            "cancer", "(cancers?|neoplasms?|tumou?rs?|malignanc(y|ies))"
        )
        matches_phrase = any(
            re.search(pattern, text.lower()) for text in [title, *conditions.split(";")]
        )
        return matches_phrase and not trial_countries.isdisjoint(
            map(str.lower, expanded_places)
        )

    expected = set()
    for _, phrase, location, n_trials in values(search_result_sizes(spark, data_dir)):
        keys = [
            key for key, *fields in trials if matches_search(phrase, location, *fields)
        ]
        assert n_trials == len(keys)
        expected |= {(phrase, location, key) for key in keys}
    replayed = values(
        registry_search_replay(spark, data_dir), *cohorts.EXPRESSIONS, "nct_id"
    )
    assert replayed and replayed == sorted(expected)
