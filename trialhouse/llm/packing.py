"""Best-fit packing of documents into training sequences, splitting only those too long to fit.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from trialhouse.llm.tasks import Batches, positions_within_groups, map_batches
from trialhouse.llm.tokens import Vocabulary, ids_to_binary_array, select_valid_text

SEQUENCE_TOKENS = 4096
SHARD_DOCUMENTS = 16_384
MAX_SHARDS = 1 << 17


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Run :func:`split_into_pieces` and :func:`pack_pieces` to tokenize and place each piece."""
    return pack_pieces(
        split_into_pieces(docs, vocabulary, capacity),
        estimate_num_shards(docs),
        capacity,
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text in full, splitting only documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``ids``. Every row is treated as a document, even if its id is null or duplicated. A null or
    empty text produces only the end-of-document token. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_valid_text(docs), partial(_split_batches, vocabulary, capacity), schema
    )


def estimate_num_shards(docs: DataFrame) -> int:
    """Choose a shard count so each shard fills thousands of sequences and leaves about one partial.

    The count is capped at ``MAX_SHARDS`` because Spark tracks every shard for each upstream task;
    beyond that, the shards get larger. A shard streams its pieces and stores only one integer per
    open sequence.
    """
    return min(max(1, math.ceil(docs.count() / SHARD_DOCUMENTS)), MAX_SHARDS)


def pack_pieces(
    pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` using best-fit decreasing.

    Pieces are distributed round-robin over ``shards`` partitions, which avoids skew by id, length
    or source. Each partition is packed longest first, with ties broken by ``doc_id`` and ``piece``.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    ordered = pieces.repartition(shards).sortWithinPartitions(
        desc("length"), "doc_id", "piece"
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return map_batches(ordered, partial(_pack_batches, capacity), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


class OpenBins:
    """Open bins indexed by free space, with a segment tree for best-fit lookup.

    Leaf ``r`` stores ``r`` if some bin has exactly that much free space, and 0 otherwise. Each
    internal node stores the maximum of its children. Placing an item takes O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one, and return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a length of {length} is not between 1 and {self.capacity}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._bins[free_space].pop()
            self._update(free_space)
        else:
            free_space, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        return self._tree[node]

    def _update(self, free_space: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        tree[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _split_batches(vocabulary: Vocabulary, capacity: int, batches: Batches) -> Batches:
    for doc_ids, doc_lengths, token_ids in vocabulary.encode(batches):
        n_pieces = (doc_lengths - 1) // capacity + 1
        doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_idx = positions_within_groups(n_pieces)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": ids_to_binary_array(token_ids, lengths),
            }
        )


def _pack_batches(capacity: int, batches: Batches) -> Batches:
    bins = OpenBins(capacity)
    base_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        placements = [bins.place(length) for length in batch["length"].to_pylist()]
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        batch = batch.append_column("sequence_id", pa.array(base_id + bin_ids))
        yield batch.append_column("offset", pa.array(offsets))
