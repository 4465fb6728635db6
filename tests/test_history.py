import itertools
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, zeroifnull

from tests.builders import (
    day,
    make_df,
    make_load_row,
    load_run,
    sort_nulls_first,
    trial,
    values,
)
from trialhouse.operators import history, timeline
from trialhouse.schemas import LOAD_ROWS_SCHEMA, LOAD_RUNS_SCHEMA, TRIALS_SCHEMA


def seen(load_id, status, last_update_date=None, key="A", row_no=1, **timestamps):
    attributes = {"overall_status": status, "last_update_post_date": last_update_date}
    return make_load_row(load_id, row_no, key, **timestamps, **attributes)


@pytest.fixture
def log(spark):
    trial_rows = [
        trial("A", 1, overall_status="OPEN", last_update_post_date="2024-05-01")
    ]
    load_rows = [
        seen(1, "OPEN", "2024-05-01"),
        *[seen(2, "Open", "2024-04-01")] * 2,
        seen(3, None, "2024", at=2),
        seen(4, "OPEN", "2024-05-01", landed=9),
        seen(4, "DONE", key="B", row_no=2),
        *[seen(5, "OPEN", key=None)] * 2,
    ]
    return make_df(TRIALS_SCHEMA, trial_rows), make_df(LOAD_ROWS_SCHEMA, load_rows)


@pytest.mark.parametrize("slice_rows", [1, 40, 10_000])
def test_window_results_are_independent_of_slice_size(spark, configure, slice_rows):
    configure({timeline.MIN_SLICE_ROWS_SETTING: str(slice_rows)})
    rng = random.Random(slice_rows)
    keys = ["hot"] * 10 + ['w"é'] * 4 + list("abcdef")
    nullable_ints = [None, *range(50)]
    value_by_sort_key = {
        (
            rng.choice(keys),
            day(rng.choice([0, 1e-11, 1])),
            rng.choice(nullable_ints),
        ): rng.choice(nullable_ints)
        for _ in range(600)
    }
    rows = [(*sort_key, value) for sort_key, value in value_by_sort_key.items()]
    expected = []
    for _, group in itertools.groupby(sort_nulls_first(rows), key=lambda row: row[0]):
        group = list(group)
        padded_values = [None, *(row[3] or 0 for row in group), None]
        for i, row in enumerate(group):
            preceding_max = max(
                (other[3] for other in group[:i] if other[3] is not None), default=None
            )
            expected.append(
                (
                    *row,
                    padded_values[i],
                    padded_values[i + 2],
                    preceding_max,
                    i,
                    len(group) - i - 1,
                )
            )

    df_with_duplicates = make_df(
        "k string, at timestamp, n int, v int", rows + rows[:1] * 200 + rows[::7]
    )
    window = timeline.SkewAwareWindow.of(df_with_duplicates, "k", ["at", "n"])
    assert (window.sliced is None) == (slice_rows == 10_000)
    annotated = window.annotate(
        before=timeline.lag(zeroifnull("v")),
        after=timeline.lead(zeroifnull("v")),
        most=timeline.max_preceding(col("v")),
        earlier=timeline.count_preceding(),
        later=timeline.count_following(),
    )
    assert values(annotated.rows()) == expected


def test_history_keeps_zero_length_and_reverted_versions(log):
    columns = (
        "nct_id",
        "version_no",
        "overall_status",
        "valid_from",
        "valid_to",
        "n_rows",
    )
    assert values(history.trial_history(*log), *columns) == [
        ("A", 1, "OPEN", day(1), day(2), 2),
        ("A", 2, "Open", day(2), day(2), 1),
        ("A", 3, None, day(2), day(4), 1),
        ("A", 4, "OPEN", day(4), None, 1),
        ("B", 1, "DONE", day(4), None, 1),
    ]


def test_load_change_counts(log):
    assert values(history.count_load_changes(*log)) == [
        (1, 0, 0, 1, 0),
        (2, 0, 1, 0, 0),
        (3, 0, 1, 0, 0),
        (4, 1, 1, 0, 0),
        (5, 0, 0, 0, 1),
    ]


def test_stale_overwrite_requires_strictly_older_full_date(log):
    expected = [(2, 1, "A", date(2024, 4, 1), date(2024, 5, 1))]
    assert values(history.find_stale_overwrites(*log)) == expected


def test_status_transitions_are_case_insensitive(log):
    expected = [("open", "unknown", 1, 1), ("unknown", "open", 1, 1)]
    assert values(history.status_transitions(*log)) == expected


def test_status_durations_use_only_ended_intervals(log):
    expected = [("done", 1, 0, None), ("open", 2, 1, 1.0), ("unknown", 1, 1, 2.0)]
    assert values(history.status_durations(*log)) == expected


def test_snapshot_as_of_excludes_late_arriving_rows(log):
    snapshot_df = history.snapshot_as_of(*log, day(4))
    assert values(snapshot_df, "nct_id", "overall_status") == [
        ("A", None),
        ("B", "DONE"),
    ]


def test_snapshot_diff_ignores_reverted_values(log):
    expected_inserts = [("B", "overall_status", "inserted", None, "DONE")]
    assert values(history.snapshot_diff(*log)) == expected_inserts
    trials_df, load_rows_df = log
    assert values(
        history.snapshot_diff(trials_df, load_rows_df.where("load_id < 4"))
    ) == [
        ("A", "last_update_post_date", "changed", "2024-05-01", "2024"),
        ("A", "overall_status", "cleared", "OPEN", None),
    ]


def test_daily_status_counts_forward_fill_days_without_loads(log):
    counts_df = history.daily_status_counts(*log, date(2025, 1, 1), date(2025, 1, 5))
    assert [
        (status_date.day, status, n) for status_date, status, n in values(counts_df)
    ] == [
        (2, "open", 1),
        (3, "unknown", 1),
        (4, "unknown", 1),
        (5, "done", 1),
        (5, "open", 1),
    ]


def test_dropped_trials_are_detected_per_search_from_non_empty_loads(spark):
    runs = [*map(load_run, (1, 2, 3, 4)), load_run(5, search_id=2)]
    keys_by_load = {
        1: ["gone", "back"],
        2: [None],
        3: ["back"],
        5: ["gone"],
        6: ["unknown load"],
    }
    rows = [
        make_load_row(load_id, n, key)
        for load_id in keys_by_load
        for n, key in enumerate(keys_by_load[load_id], 1)
    ]
    dropped_df = history.find_dropped_trials(
        make_df(LOAD_ROWS_SCHEMA, rows), make_df(LOAD_RUNS_SCHEMA, runs)
    )
    assert values(dropped_df) == [(1, "gone", day(1), 2)]
