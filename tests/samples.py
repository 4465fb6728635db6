"""Synthetic data shared by several test modules. The malformed JSON and CSV are intentional."""

import json
import random
from datetime import date

from tests.builders import (
    day,
    make_load_row,
    load_run,
    make_page,
    saved_filter,
    study,
    trial,
)
from trialhouse.schemas import STUDY_COLUMNS


def _make_trial(*column_values) -> dict:
    return trial(**dict(zip(STUDY_COLUMNS, column_values)))


_COUNTRIES_WITH_COMMAS = "Korea, Republic of|Moldova, Republic of"
_ACTS = "INTERVENTIONAL"
_WATCHES = "OBSERVATIONAL"

# Small enough to compute expected results by hand.
SAMPLE_TRIALS = [
    _make_trial(
        "E1",
        "Breast Cancer",
        "Vaccine",
        "RECRUITING",
        _ACTS,
        "2024-01-15",
        "Portugal|Spain",
    ),
    _make_trial(
        "E2",
        "Lung CANCER",
        "100% Dose_A",
        "COMPLETED",
        _WATCHES,
        "2024-01-31",
        _COUNTRIES_WITH_COMMAS,
    ),
    _make_trial(
        "E3",
        "Precancerous Lesion",
        "Breast screening",
        None,
        None,
        "2024-03-01",
        "None",
    ),
    _make_trial(
        "E4", "Lymphoma", None, "Recruiting", _ACTS, "2024-03-02", "France ; Portugal"
    ),
    _make_trial(
        "E5", "Colon Cancer", "Month only", "COMPLETED", _ACTS, "2024-02", "Portugal"
    ),
    _make_trial("E6", None, "No cancer data", "TERMINATED", "EXPANDED_ACCESS"),
]

_VALID_DATES = [
    "2022-01-01",
    "2023-06-30",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2021-03-05",
]
_EDGE_DATES = [
    "2025-01-02",
    "2021-12-31",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2020-02-01",
]
_INVALID_DATES = [
    *(None, "", "2024", "2024-03", "2023-02-29", "0000-01-01"),
    *("2024-01-01\n", " 2024-01-01"),
]
_VALUES_BY_COLUMN = {
    "brief_title": [
        *(
            None,
            "",
            " padded ",
            "Breast immunotherapy",
            'a "quoted", two-line\r\nmelanoma title',
        ),
        *(
            "100% dose_a",
            "a\\b",
            "Phase 🧬 lung CANCER",
            "ends in \\",
            "CÂNCER\rde mama",
        ),
    ],
    "overall_status": [
        None,
        "",
        " ",
        "RECRUITING",
        "Recruiting",
        "COMPLETED",
        "completed ",
    ],
    "study_type": [None, "", "\N{NO-BREAK SPACE}", _ACTS, _ACTS, _WATCHES, "Unknown"],
    "start_date": _VALID_DATES * 4 + _EDGE_DATES + _INVALID_DATES,
    "last_update_post_date": _VALID_DATES + _EDGE_DATES + _INVALID_DATES,
}
_CONDITIONS = [
    "Breast Cancer",
    "breast cancer ",
    "Melanoma",
    "",
    " ",
    "Cancer, Lung",
    "肿瘤",
    "𝛼",
]
_COUNTRIES = [
    *(
        "Portugal",
        "Spain",
        " Spain ",
        "portugal",
        "Korea, Republic of",
        "NONE",
        "",
        "Åland",
    ),
    *("France ; Portugal", "Belgium,\tFrance", "Italy\t", "ｚ", "𝛼"),
]
_SEARCH_TERMS = [
    *(None, "", " \t", " BREAST ", "%", "_", "b_east"),
    *("100\\% dose", "a\\\\b", "\\lung", "0\\"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables randomly, with ties, duplicates, a hot key and edge-case values."""
    rng = random.Random(seed)
    keys = [f"K{number}" for number in range(400)] + ["k1", "K1 ", ""]

    def random_attributes() -> dict:
        delimited_fields = {
            "condition": "; ".join(rng.choices(_CONDITIONS, k=rng.randint(0, 4))),
            "location_country": "|".join(rng.choices(_COUNTRIES, k=rng.randint(0, 4))),
        }
        present = {
            name: text for name, text in delimited_fields.items() if rng.random() < 0.9
        }
        return {
            **present,
            **{name: rng.choice(pool) for name, pool in _VALUES_BY_COLUMN.items()},
        }

    shared_attributes = [random_attributes() for _ in range(3)]

    def random_batch() -> list[dict]:
        ids = ["HOT", *rng.sample(keys[-40:], rng.randint(0, 4))]
        ids += rng.choice([[], [], [], [], [None], [None, None], ["HOT"]])
        return [
            {"nct_id": key, **rng.choice([*shared_attributes, random_attributes()])}
            for key in ids
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    day_offsets = [
        -400,
        -1,
        0,
        0.5,
        0.5 + 1e-11,
        30,
        44.99,
        45,
        45.5,
        46,
        89.99,
        90,
        200,
    ]
    page_limits = [None, None, None, "0", "1", "02", " 1", "x", "", "9" * 30]
    runs = [
        load_run(
            number,
            rng.choice(day_offsets),
            rng.choice([1, 1, 2, 3]),
            max_pages=rng.choice(page_limits),
        )
        for number in range(60)
    ]
    load_rows, csv_lines, pages = [], [], []
    for load_id in range(3, 64):
        load_day = rng.choice(day_offsets)
        for number, row in enumerate(random_batch(), 1):
            landed_day = load_day + rng.choice([0, 0, 1 / 24, 0.05, 9, 80])
            load_rows.append(
                make_load_row(
                    load_id, number * 31, at=load_day, landed=landed_day, **row
                )
            )
        for number, row in enumerate(random_batch(), 1):
            csv_lines.append(
                {
                    "load_id": load_id,
                    "line_no": number,
                    "csv_text": _random_csv_record(row, rng),
                }
            )
        pages += _random_pages(load_id, random_batch(), rng)
    return {
        "trials": [
            trial(key, rng.choice(day_offsets), **random_attributes())
            for key in keys[:-20]
        ],
        "load_runs": runs,
        "study_pages": with_duplicates(pages),
        "csv_lines": with_duplicates(csv_lines),
        "load_rows": with_duplicates(load_rows),
        "filter_states": [_random_filter(number, rng) for number in range(40)],
        "country_places": [
            {"country": country, "place": place}
            for country, place in [("Spain", "Europe")] * 2
            + [(None, "Europe"), ("Åland", None)]
        ],
    }


def _random_csv_record(row: dict, rng: random.Random) -> str | None:
    def format_field(text: str) -> str:
        needs_quotes = any(char in text for char in '",\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    record = ",".join(format_field(row.get(name) or "") for name in STUDY_COLUMNS)
    malformed_records = [None, "", record + ",", record + "\n", 'x"' + record]
    return rng.choice(malformed_records) if rng.random() < 0.05 else record


def _random_pages(load_id: int, rows: list[dict], rng: random.Random) -> list[dict]:
    def make_document(row: dict):
        conditions = (row.get("condition") or "").split("; ") + [None]
        sites = [
            {"country": name} for name in (row.get("location_country") or "").split("|")
        ]
        edge_case_conditions = [
            "Alone",
            7,
            0,
            False,
            True,
            {},
            None,
            ["é" * 1200],
            [1, True, "x"],
        ]
        return study(
            row["nct_id"],
            row["brief_title"],
            statusModule={
                "overallStatus": row["overall_status"],
                "startDateStruct": {
                    "date": rng.choice([row["start_date"]] * 5 + [2020])
                },
                "lastUpdateSubmitDate": row["last_update_post_date"],
            },
            designModule=rng.choice(
                [{"studyType": row["study_type"]}] * 3 + [None, "x", []]
            ),
            conditionsModule={
                "conditions": rng.choice([conditions] * 9 + edge_case_conditions)
            },
            contactsLocationsModule={
                "locations": sites + ["junk", None, {}, {"country": 5}]
            },
        )

    documents = [
        rng.choice([{}, None, 3]) if rng.random() < 0.02 else make_document(r)
        for r in rows
    ]
    pages = []
    for number, offset in enumerate(range(0, len(documents), 2), 1):
        envelope = {
            "totalCount": rng.choice([len(rows)] * 5 + [str(len(rows)), 2.5, None])
        }
        if offset + 2 < len(documents):
            envelope["nextPageToken"] = rng.choice(
                [f"t{number + 1}"] * 5 + ["other", "", 4]
            )
        metadata = {"page_token": f"t{number}", "landed_at": day(rng.uniform(0, 90))}
        base_page = make_page(
            load_id,
            number,
            *documents[offset : offset + 2],
            envelope=envelope,
            **metadata,
        )
        body = base_page["body"]
        faults = [
            {"http_status": 400},
            {"http_status": None},
            {"body": '{"studies": {}}'},
        ]
        faults += [
            {"body": text}
            for text in (None, body[:-1], body + "x", body * 2, "[]", "{}")
        ]
        faults += [{"body": json.dumps(json.loads(body), indent=2, ensure_ascii=False)}]
        pages.append(
            {**base_page, **(rng.choice(faults) if rng.random() < 0.2 else {})}
        )
    return pages


def _random_filter(filter_id: int, rng: random.Random) -> dict:
    unset = [None, []] * 3
    return saved_filter(
        filter_id,
        start_month=rng.choice(
            [None, date(1, 1, 9), date(2021, 3, 31), date(2024, 12, 5)]
        ),
        end_month=rng.choice([None, None, date(9999, 12, 31), date(2024, 2, 29)]),
        statuses=rng.choice([*unset, ["recruiting", None], ["unknown", ""], [" "]]),
        study_types=rng.choice(
            [*unset, ["Unknown", _ACTS], ["\N{NO-BREAK SPACE}", None]]
        ),
        countries=rng.choice(
            [*unset, ["Spain", "Spain", None], ["Republic of"], [" Spain "]]
        ),
        search_text=rng.choice(_SEARCH_TERMS),
    )
