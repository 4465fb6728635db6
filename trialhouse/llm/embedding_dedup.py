"""Cluster near-duplicate embeddings using product quantisation with exact reranking.

Exact duplicates are collapsed first. Each distinct vector is assigned to its nearest inverted list
(its ``home``) and probes that list and nearby ones. A dense cluster shares one list, which is
searched in tiles.

1. *Candidate generation.* A list receives its own vectors in full, but only the codes of other
   vectors that probe it, so an extra probe costs a few bytes. Distance table lookups select the
   vectors that may have a link (a near-duplicate match) in that list.
2. *Reranking.* Only the candidates are shuffled in full and compared by exact cosine similarity.
   Links are counted and merged within each tile, so neither step materialises pairs.

The lookup accounts for each code's quantisation error, so a link is missed only if neither vector
probes the other's list. That cannot happen if either lies within the link radius of its own
centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from trialhouse.llm.frames import bounded_sample
from trialhouse.llm.linking import (
    split_into_tiles,
    union_components,
    with_component_ids,
)
from trialhouse.llm.quantizer import NO_LIST, Quantizer
from trialhouse.llm.tasks import positions_within_groups, ship_library
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

_MAX_INDEXED_DIMENSIONS = 1024
_SAMPLE_ROWS_PER_LIST = 8
_PAIRS_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-3
_LIST_KEY_COLUMNS = ("label", "length", "list_no")


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of the similarity search.

    ``recall``
        Target recall for pairs at exactly ``min_cosine``; more similar pairs have higher recall.
    ``max_sample_rows``
        Maximum number of vectors used to fit the quantiser. All vectors are still indexed. The
        number of lists is the square root of the vector count, capped at an eighth of this value.
    ``part_rows``
        Number of rows per split when an oversized list is divided into tiles.
    """

    min_cosine: float = 0.93
    recall: float = 0.98
    max_sample_rows: int = 32_768
    part_rows: int = 8192


def cluster_embeddings(
    vectors_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same ``label`` and length are linked if their cosine similarity, in double
    precision, is at least ``min_cosine``. ``component_id`` is the smallest id in the connected
    component, and the row with that id is kept.

    A row has no links if its id, label or ``embedding`` is null, or if the vector is empty, zero or
    has a null or non-finite element. Duplicate rows link to each other. Other columns are ignored,
    and empty input produces empty output.
    """
    content_hash = when(_is_comparable(), _content_hash()).alias("content")
    hashed_df = vectors_df.select("vec_id", "label", "embedding", content_hash)
    valid_df = hashed_df.dropna(subset="content")
    quantizer = _fit_quantizer(valid_df, config)
    index_df = materialize(_index(valid_df, quantizer), "vector-index")

    candidates_df = materialize(
        _find_candidates(index_df, quantizer, config), "vector-shortlist"
    )
    links_df = materialize(
        _rerank(index_df.join(candidates_df, "node"), config), "vector-links"
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = index_df.select("node", "content", "first_id", "copies").join(
        link_counts_df, "node", "left"
    )
    components_df = with_component_ids(
        nodes_df, links_df.selectExpr("node AS a", "root AS b")
    )
    n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        hashed_df.select("vec_id", "content"), components_df, "content", "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_keys & is_finite & exists("embedding", lambda x: x != 0)


def _content_hash() -> Column:
    """Return a 128-bit hash used as a join key, so that the join does not shuffle embeddings."""
    return struct(
        *(xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )


def _fit_quantizer(df: DataFrame, config: SearchConfig) -> Quantizer:
    aggregates = approx_count_distinct("content.a"), mode(
        size("embedding"), deterministic=True
    )
    n_vectors, modal_length = df.agg(*aggregates).first()
    n_dims = min(modal_length or 1, _MAX_INDEXED_DIMENSIONS)
    truncated_df = df.select(
        "content", F.slice("embedding", 1, n_dims).alias("embedding")
    ).distinct()
    sample = bounded_sample(
        truncated_df, "content", config.max_sample_rows, n_vectors
    ).toArrow()
    points = (
        _to_unit_vectors(sample["embedding"].combine_chunks(), n_dims)
        if n_vectors
        else np.eye(1)
    )
    n_lists = max(1, min(math.isqrt(n_vectors), len(points) // _SAMPLE_ROWS_PER_LIST))
    return Quantizer.fit(points, n_lists, config.min_cosine, config.recall)


def _index(df: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Return one ``node`` per distinct vector, with its ``copies``, ``lists`` and ``codes``."""
    ship_library(df.sparkSession)

    @arrow_udf("lists array<int>, codes array<tinyint>, error float")
    def encode(embeddings: pa.Array) -> pa.Array:
        lists, codes, error = quantizer.encode(
            _to_unit_vectors(embeddings, quantizer.dimensions)
        )
        columns = [
            _probes_to_list_array(lists),
            _matrix_to_list_array(codes.astype(np.int8)),
            error,
        ]
        return pa.StructArray.from_arrays(columns, ["lists", "codes", "error"])

    distinct_df = df.groupBy("content", "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    encoded_df = distinct_df.withColumn("coded", encode("embedding"))
    return encoded_df.select(*distinct_df.columns, "coded.*").withColumns(
        {"length": size("embedding"), "node": monotonically_increasing_id()}
    )


def _find_candidates(
    index_df: DataFrame, quantizer: Quantizer, config: SearchConfig
) -> DataFrame:
    """Return each candidate ``node`` and, as ``promising``, the lists where it may have a link."""
    home_list = col("lists")[0]
    home_embedding = when(home_list == col("list_no"), col("embedding")).alias(
        "embedding"
    )
    tiles_df = _build_tiles(index_df, "lists", config).select(
        "tile",
        "list_no",
        "node",
        home_list.alias("home"),
        "codes",
        "error",
        home_embedding,
    )
    candidates_df = tiles_df.groupBy("tile").applyInArrow(
        lambda tile: _find_tile_candidates(quantizer, config.min_cosine, tile),
        "node bigint, list_no int",
    )
    return candidates_df.groupBy("node").agg(collect_set("list_no").alias("promising"))


def _rerank(candidates_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each tile's linked vectors as ``node``, with their tile-local ``root`` and ``n_links``."""
    tiles_df = _build_tiles(candidates_df, "promising", config).select(
        *_LIST_KEY_COLUMNS, "tile", "side", "node", "copies", "lists", "embedding"
    )
    return tiles_df.groupBy(*_LIST_KEY_COLUMNS, "tile").applyInArrow(
        lambda tile: _link_tile(config.min_cosine, tile),
        "node bigint, root bigint, n_links bigint",
    )


def _build_tiles(
    vectors_df: DataFrame, lists_col: str, config: SearchConfig
) -> DataFrame:
    entries_df = vectors_df.withColumn("list_no", explode(lists_col))
    entries_df = entries_df.withColumn("bucket", xxhash64(*_LIST_KEY_COLUMNS))
    return split_into_tiles(entries_df, "node", config.part_rows)


def _to_unit_vectors(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``n_dims`` dimensions."""
    lengths = embeddings.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = positions_within_groups(lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    norms = np.sqrt(np.bincount(row, values * values))
    matrix = np.zeros((len(lengths), n_dims))
    in_bounds = column < n_dims
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _probes_to_list_array(lists: np.ndarray) -> pa.Array:
    is_probed = lists != NO_LIST
    offsets = np.append(0, is_probed.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, lists[is_probed])


def _list_array_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _iter_row_batches(rows: np.ndarray, n_targets: int) -> Iterator[np.ndarray]:
    """Split ``rows`` into batches that can be compared with ``n_targets`` vectors in bounded memory."""
    batch_size = min(_ROWS_PER_BATCH, math.ceil(_PAIRS_PER_BATCH / max(n_targets, 1)))
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _find_tile_candidates(
    quantizer: Quantizer, min_cosine: float, tile: pa.Table
) -> pa.Table:
    home_lists = tile["home"].to_numpy()
    codes = _list_array_to_matrix(tile["codes"])
    max_sq_distance = (
        np.square(math.sqrt(2 - 2 * min_cosine) + tile["error"].to_numpy())
        + _ROUNDING_TOLERANCE
    )
    embeddings = tile["embedding"].combine_chunks()
    is_candidate = np.zeros(len(tile), bool)
    for members in _iter_row_batches(
        np.flatnonzero(home_lists == tile["list_no"].to_numpy()), len(tile)
    ):
        unit_vectors = _to_unit_vectors(embeddings.take(members), quantizer.dimensions)
        is_close = (
            quantizer.distances(unit_vectors, home_lists, codes) <= max_sq_distance
        )
        is_close[np.arange(len(members)), members] = False
        is_candidate[members] |= is_close.any(axis=1)
        is_candidate |= is_close.any(axis=0)
    return tile.select(["node", "list_no"]).filter(is_candidate)


def _link_tile(min_cosine: float, tile: pa.Table) -> pa.Table:
    nodes, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    vectors = _list_array_to_matrix(tile["embedding"]).astype(np.float64)
    lists = tile["lists"].combine_chunks()
    norms = np.linalg.norm(vectors, axis=1)
    home_lists, home_indices = np.unique(
        pc.list_element(lists, 0).to_numpy(), return_inverse=True
    )
    members = np.flatnonzero(home_lists[home_indices] == tile["list_no"][0].as_py())
    member_vectors = vectors[members].T
    is_probed = _is_probed(home_lists, lists.take(members))

    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for queries in _iter_row_batches(np.arange(len(tile)), len(members)):
        links = (
            vectors[queries] @ member_vectors / np.outer(norms[queries], norms[members])
            >= min_cosine
        )
        # If two vectors probe each other's list, count their link once, with the smaller node as query.
        should_count = ~is_probed[home_indices[queries]] | (
            nodes[queries, None] < nodes[members]
        )
        links &= (side[queries, None] == -side[members]) & should_count
        n_links[queries] += links @ copies[members]
        n_links[members] += copies[queries] @ links
        i, j = np.nonzero(links & (roots[queries, None] != roots[members]))
        union_components(roots, queries[i], members[j])
    linked = np.flatnonzero(n_links)
    columns = {
        "node": nodes[linked],
        "root": nodes[roots[linked]],
        "n_links": n_links[linked],
    }
    return pa.table(columns)


def _is_probed(home_lists: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Return a mask of which rows of ``lists`` contain each of the sorted ``home_lists``."""
    probed_lists = lists.flatten().to_numpy()
    row = lists.value_parent_indices().to_numpy()
    matrix = np.zeros((len(home_lists), len(lists)), bool)
    is_home = np.isin(probed_lists, home_lists)
    matrix[np.searchsorted(home_lists, probed_lists[is_home]), row[is_home]] = True
    return matrix
