"""Near-duplicate clustering using SimHash fingerprints of word shingles.

Fingerprints are deduplicated first, then bucketed into LSH tables so that every close pair shares
a bucket. Each task compares the fingerprints in its buckets using bit slicing (``bit_slices``).
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh64_intdigest

from trialhouse.llm.bit_slices import iter_close_pairs
from trialhouse.llm.fingerprints import fingerprint_to_hex
from trialhouse.llm.frames import document_key, temp_column_name
from trialhouse.llm.linking import (
    block_masks,
    build_lsh_tables,
    choose_num_key_blocks,
    split_into_tiles,
    union_components,
    with_component_ids,
)
from trialhouse.llm.tasks import Batches, map_batches, ship_library
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_RADIUS = 3
DEFAULT_ROWS_PER_SPLIT = 8192

_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``radius``, and ``component_id`` is the
    smallest id in the connected component. All shingles count toward the fingerprint regardless of
    text length, and tied bits are 0. Null and blank texts have a zero fingerprint and are matched
    normally. Duplicate rows are preserved. Rows with a null id are matched too, but
    ``component_id`` is null only if the component has no other id. Other columns are ignored, and
    empty input gives empty output.
    """
    hex_fingerprint = fingerprint_to_hex("fingerprint").alias("fingerprint")
    return _assign_components(docs, shingle_words, radius).select(
        "key.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Keep exactly one full row per cluster, whose ``doc_id`` equals the ``component_id``."""
    components = _assign_components(docs, shingle_words, radius)
    candidates = components.where(col("key.doc_id").eqNullSafe(col("component_id")))
    key_col = temp_column_name()
    keys_to_keep = materialize(
        candidates.groupBy("root").agg(F.min("key").alias(key_col)).drop("root"), "kept"
    )
    # Cast the join key to the stored type, or the join's implicit cast shuffles the texts twice.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(keys_to_keep.schema[key_col].dataType)
    )
    return (
        keyed_docs.join(keys_to_keep, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints within ``radius`` or linked by a path.

    The edges give the same connected components as the full set of close pairs.
    """
    n_key_blocks = choose_num_key_blocks(fingerprints.count(), radius)
    lsh_entries = build_lsh_tables(fingerprints, block_masks(radius, n_key_blocks))
    tiles = split_into_tiles(lsh_entries, "fingerprint", rows_per_split).select(
        "tile", "fingerprint"
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(sorted_tiles, partial(_link_tiles, radius), "a bigint, b bigint")


def shingle_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, k, None) for k in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def _fingerprint(shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [shingle_simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(values, pa.int64())

    return simhash(col("text").cast("binary"))


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    ship_library(docs.sparkSession)
    fingerprint = _fingerprint(shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("first_id")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
    components = with_component_ids(
        nodes, find_spanning_edges(distinct_fingerprints, radius)
    )
    return join_lookup(
        doc_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that no tile spans a batch boundary."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined[:last_tile_start]
        carryover = [combined[last_tile_start:]]
    yield from carryover


def _link_tiles(radius: int, batches: Batches) -> Batches:
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for a, b in iter_close_pairs(
            fingerprints, np.searchsorted(tiles, tiles, "right"), radius
        ):
            union_components(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )
