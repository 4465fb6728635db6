"""Synthetic test documents and brute-force reference implementations."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df
from trialhouse.llm.inputs import SCHEMAS

_SYLLABLES_BY_LANG = {
    "en": ("th", "er", "on", "an", "ing", "ed", "wh", "ly"),
    "de": ("sch", "ein", "ung", "ach", "ü", "tz", "ge", "ß"),
}

# Output and intermediate column names used by the operators, for testing name collisions.
_CONFLICTING_COLUMNS = """
    a b bucket component_id content copies count evidence fingerprint first_id held_out host ids
    importance key lang_pred length lines n n_links n_removed n_tokens node offset path payload
    piece quality rank root row score sequence_id size start target term tile weight words
    _lookup"""


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        rng.choices(_SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4))
        for _ in range(n_words)
    )
    return " ".join(map("".join, words))


# Covers nulls in each column; empty, blank and very long texts; duplicate rows; and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (-5, generate_text(1, 40), "en", "a"),
    (0, None, "en", "a"),
    (1, "", None, None),
    (2, " \n\t\r\n", "de", "b"),
    (3, "12 -- 34 🧬", "de", "b"),
    (4, "Ünï\x00code İΣ 語 it's x y <|endoftext|>", None, "b"),
    (5, "\n".join(generate_text(n, 300, "de") for n in range(250)), "de", None),
    *[(6, generate_text(2, 60), "en", "c")] * 3,
    (7, generate_text(3, 30), "en", "c"),
    (7, generate_text(4, 30, "de"), "de", "c"),
    (8, generate_text(1, 40), "en", "a"),
    (None, generate_text(5, 25), "en", "a"),
    (2**62, "Word", "en", "empty?"),
]


def documents(rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    return make_df(SCHEMAS["documents"], rows).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS.split()})


def reference_component_ids(ids: list, is_linked) -> list:
    """Return the smallest non-null id in each index's connected component under ``is_linked(i, j)``."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for i in component:
                component += [
                    j for j in range(len(ids)) if is_linked(i, j) and j not in component
                ]
            min_id = min(
                (ids[i] for i in component if ids[i] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[index] for index in range(len(ids))]


def generate_clustered_fingerprints(seed: int, n: int) -> list[int]:
    """Generate distinct signed fingerprints, most a small Hamming distance from an earlier one."""
    rng, fingerprints = random.Random(seed), [0, -1]
    while len(fingerprints) < n:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5, 30]))
        )
        candidate = ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()
