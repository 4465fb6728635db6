import re
from itertools import combinations, zip_longest

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import make_df, get_executed_plan, sort_nulls_first, values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    reference_hamming_distance,
    generate_clustered_fingerprints,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trialhouse.llm import fingerprints
from trialhouse.llm.linking import choose_num_key_blocks


def reference_fingerprint(*texts: str | None) -> int:
    hashes, weights = [], []
    for text in texts:
        words = (text or "").lower().encode().split()
        for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
            word_hash = xxh64_intdigest(word, 42)
            hashes.append(
                xxh64_intdigest(next_word, word_hash) if next_word else word_hash
            )
            weights.append(min(len(word + next_word), fingerprints.MAX_TERM_WEIGHT))
    signs = np.where(
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype="u8") & 1, 1, -1
    )
    bits = np.packbits(np.array(weights) @ signs > 0, bitorder="little")
    return int.from_bytes(bits, "little", signed=True)


def test_fingerprints_match_reference_without_python_udfs(spark):
    fingerprints_df = fingerprints.fingerprint_texts(
        with_conflicting_columns(documents(EDGE_CASE_DOCUMENTS))
    )
    texts_by_id = {
        row[0]: [r[1] for r in EDGE_CASE_DOCUMENTS if r[0] == row[0]]
        for row in EDGE_CASE_DOCUMENTS
    }
    actual = dict(values(fingerprints_df))
    assert actual == {
        doc_id: reference_fingerprint(*texts) for doc_id, texts in texts_by_id.items()
    }
    assert actual[0] == actual[1] == actual[2] == 0
    assert actual[6] == reference_fingerprint(texts_by_id[6][0])
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(fingerprints_df))


def test_hamming_distance_grows_with_edit_size(spark):
    words = generate_text(1, 1000).split()
    edited_rows = [
        (n, " ".join([*words[n:], generate_text(2, n)])) for n in (0, 5, 400, 1000)
    ]
    hashes = [
        fp for _, fp in values(fingerprints.fingerprint_texts(documents(edited_rows)))
    ]
    identical, small_edit, large_edit, unrelated = (
        reference_hamming_distance(hashes[0], fp) for fp in hashes
    )
    assert identical <= small_edit <= 5 < large_edit < unrelated


@pytest.mark.parametrize(
    "radius, key_blocks, part_rows", [(3, 2, 4096), (3, 3, 4), (6, 1, 30)]
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, radius, key_blocks, part_rows
):
    hashes = sorted(generate_clustered_fingerprints(radius, 400))
    distinct_df = make_df("fingerprint bigint", zip(hashes))
    pairs_df = fingerprints.find_near_duplicate_pairs(
        distinct_df, radius, key_blocks, part_rows
    )
    assert values(pairs_df) == [
        pair
        for pair in combinations(hashes, 2)
        if reference_hamming_distance(*pair) <= radius
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(pairs_df)
    )


def test_key_block_count_grows_with_corpus_size_and_radius():
    assert [choose_num_key_blocks(n, 3) for n in (0, 10**9, 10**11, 10**13)] == [
        2,
        2,
        3,
        5,
    ]
    assert [choose_num_key_blocks(10**8, radius) for radius in (0, 3, 6)] == [2, 2, 3]


def test_exact_duplicates_count_as_near_duplicates(spark):
    hashes = generate_clustered_fingerprints(2, 80) + [0] * 40
    counts_df = fingerprints.with_near_duplicate_counts(
        make_df("fingerprint bigint", zip(hashes))
    )
    expected = [
        (a, sum(reference_hamming_distance(a, b) <= 3 for b in hashes) - 1)
        for a in hashes
    ]
    assert values(counts_df) == sort_nulls_first(expected)


def test_empty_input_returns_no_fingerprints(spark):
    fingerprints_df = fingerprints.fingerprint_texts(documents([]))
    assert values(fingerprints.with_near_duplicate_counts(fingerprints_df)) == []
