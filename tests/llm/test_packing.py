import math
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import sort_nulls_first, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from trialhouse.llm import packing
from trialhouse.llm.queries import packing_layout
from trialhouse.llm.tasks import map_batches


def filled(packed_df) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


@settings(deadline=None, database=None)
@given(st.sampled_from([1, 7, 16, 33]), st.lists(st.integers(0, 99)))
def test_best_fit_tree_search_matches_linear_scan(capacity, draws):
    bins = packing.OpenBins(capacity)
    bin_loads = defaultdict(int)
    for length in (draw % capacity + 1 for draw in draws):
        best_fit_load = max(
            (n for n in bin_loads.values() if n + length <= capacity), default=0
        )
        bin_id, offset = bins.place(length)
        assert offset == best_fit_load == bin_loads[bin_id]
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 9])
def test_place_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="not between"):
        packing.OpenBins(8).place(length)


def test_splits_only_long_documents_and_preserves_all_token_ids(
    spark, vocabulary, plain_ids
):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "a " * 511), (21, "a " * 512)]
    docs = with_conflicting_columns(documents(rows))
    packed_df = packing.pack_documents(docs, vocabulary, capacity=512).cache()
    expected = [
        (row[0], piece, start // 4, ids[start : start + 2048])
        for row in rows
        for ids in [plain_ids(row[1])]
        for piece, start in enumerate(range(0, len(ids), 2048))
    ]
    assert values(packed_df, "doc_id", "piece", "start", "ids") == sort_nulls_first(
        expected
    )
    assert max(filled(packed_df).values()) == 512
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in values(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packs_longest_pieces_first_to_fill_sequences(spark):
    pieces_df = spark.range(60).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id < 30, 3, 7) AS length"
    )
    assert (
        list(filled(packing.pack_pieces(pieces_df, shards=1, capacity=10)).values())
        == [10] * 30
    )


def test_duplicate_rows_are_balanced_across_shards_with_disjoint_sequences(spark):
    pieces_df = spark.range(800).selectExpr(
        "1 AS doc_id", "0 AS piece", "5 AS length", "9 AS offset"
    )
    shard_ids = [
        sequence_id >> 32
        for sequence_id in filled(packing.pack_pieces(pieces_df, 4, capacity=10))
    ]
    assert all(95 <= shard_ids.count(shard_id) <= 105 for shard_id in range(4))


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert values(packing.pack_documents(documents([]), vocabulary)) == []


def test_sample_data_sequence_count_is_near_optimal(spark, sample_dir):
    token_counts = filled(packing_layout(spark, sample_dir)).values()
    assert max(token_counts) == 4096
    assert len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1


def test_packs_all_documents_when_shard_count_is_capped(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 2)
    monkeypatch.setattr(packing, "MAX_SHARDS", 3)
    packed_df = packing.pack_documents(
        documents([(k, "a word") for k in range(100)]), vocabulary
    )
    assert values(packed_df, "doc_id") == list(range(100))
    assert len(filled(packed_df)) == 3


def test_arrow_batch_size_is_bounded_for_full_length_pieces(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    pieces_df = spark.range(3000, numPartitions=1).selectExpr(
        "binary(rpad(id, 16384, 'x')) AS ids"
    )
    row_counts, byte_sizes = zip(
        *values(map_batches(pieces_df, measure_batches, "rows bigint, bytes bigint"))
    )
    assert sum(row_counts) == 3000
    assert max(byte_sizes) < 10_000_000
