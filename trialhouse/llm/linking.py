"""Shared helpers for near-duplicate detection: size-bounded buckets and connected components."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    xxhash64,
)

from trialhouse.operators.balance import join_lookup
from trialhouse.operators.graphs import connected_components
from trialhouse.scratch import materialize

# Assumed cost of shuffling and sorting one table entry, measured in comparisons.
_ENTRY_COST = 64


def choose_num_key_blocks(n_fingerprints: int, radius: int) -> int:
    """Return the number of key blocks, at least two, that minimizes the estimated search cost.

    More key blocks mean more tables with smaller buckets. The resulting pairs are the same.
    """

    def estimate_cost(key_blocks: int) -> float:
        bucket_rows = n_fingerprints / 2 ** (64 * key_blocks / (radius + key_blocks))
        return math.comb(radius + key_blocks, key_blocks) * (_ENTRY_COST + bucket_rows)

    if not 0 <= radius <= 62:
        raise ValueError(f"a radius of {radius} is not between 0 and 62")
    return min(range(2, 65 - radius), key=estimate_cost)


def block_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the key bitmask for each table of a Hamming search, as signed 64-bit integers.

    The 64 bits are split into ``radius + key_blocks`` blocks. Fingerprints within the radius match
    on at least ``key_blocks`` of them, so there is one table per combination of that many blocks.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError(
            f"64 bits cannot be cut for radius {radius} and {key_blocks} key blocks"
        )
    blocks = [
        (1 << 64 * (i + 1) // n_blocks) - (1 << 64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def build_lsh_tables(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Return one row per ``fingerprint`` and ``table``, with a ``bucket`` from the masked bits."""
    keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = fingerprints.select(
        "fingerprint", posexplode(keys).alias("table", "bits")
    )
    return entries.select(
        "fingerprint", "table", xxhash64("table", "bits").alias("bucket")
    )


def split_into_tiles(entries: DataFrame, member_col: str, part_rows: int) -> DataFrame:
    """Split each ``bucket`` into size-bounded tiles that together cover all pairs of its members.

    An oversized bucket is hash-partitioned into parts of about ``part_rows`` rows on
    ``member_col``, whose values must be distinct. Each part is a ``tile``, as is each pair of
    parts. Any two members share exactly one tile in which their ``side`` values sum to zero.
    """
    oversized = entries.groupBy("bucket").agg(
        ceil(count("*") / part_rows).alias("parts")
    )
    oversized = materialize(oversized.where(col("parts") > 1), "crowded-buckets")
    n_parts = coalesce("parts", lit(1))
    part = pmod(xxhash64(member_col), n_parts)
    other = col("other_part")
    return (
        join_lookup(entries, oversized, "bucket", "left")
        .withColumn("other_part", explode(sequence(lit(0), n_parts - 1)))
        .withColumn(
            "tile", xxhash64("bucket", least(part, other), greatest(part, other))
        )
        .withColumn("side", signum(part - other).cast("tinyint"))
        .drop("bucket", "parts", "other_part")
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components of each ``src`` and ``dst`` pair in place (vectorized union-find).

    ``roots`` maps each node to the smallest node in its component. This lets a task emit one edge
    per node, regardless of how many edges it found.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each component's minimum ``node`` as ``root`` and ``first_id`` as ``component_id``."""
    roots = connected_components(edges.distinct())
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(with_roots, component_ids, "root")
