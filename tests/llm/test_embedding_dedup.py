import math

import numpy as np
import pytest

from tests.builders import make_df, sort_nulls_first, values
from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from trialhouse.llm.embedding_dedup import SearchConfig, cluster_embeddings
from trialhouse.llm.inputs import SCHEMAS, read_table
from trialhouse.llm.quantizer import Quantizer
from trialhouse.llm.queries import near_duplicate_embeddings


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosines: np.ndarray, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def exact_adjacency_matrix(vectors, labels) -> np.ndarray:
    normalized = l2_normalize(np.array(vectors, np.float32).astype(float))
    labels = np.array(labels)
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def run_clustering(
    vectors: np.ndarray, labels: list[int], config=SearchConfig()
) -> list[tuple]:
    rows = zip(range(len(vectors)), vectors.tolist(), labels)
    return values(cluster_embeddings(make_df(SCHEMAS["embeddings"], rows), config))


def test_approximate_distances_are_within_quantization_error():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((600, 50)))
    quantizer = Quantizer.fit(vectors[:400], n_lists=8, min_cosine=0.93, recall=0.98)
    list_ids, codes, errors = quantizer.encode(vectors)
    in_first_list = list_ids[:, 0] == 0
    approx = np.sqrt(quantizer.distances(vectors, 0, codes[in_first_list]))
    exact = np.linalg.norm(vectors[:, None] - vectors[in_first_list], axis=2)
    assert (np.abs(approx - exact) <= errors[in_first_list] + 1e-4).all()
    assert (approx <= math.sqrt(0.14) + errors[in_first_list]).mean() < 0.01
    assert quantizer.probes < 8


def test_distances_accepts_codes_from_multiple_inverted_lists():
    vectors = l2_normalize(np.random.default_rng(3).standard_normal((300, 50)))
    quantizer = Quantizer.fit(vectors, n_lists=8, min_cosine=0.93, recall=0.98)
    list_ids, codes, errors = quantizer.encode(vectors)
    approx = np.sqrt(quantizer.distances(vectors, list_ids[:, 0], codes))
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (np.abs(approx - exact) <= errors + 1e-4).all()
    assert np.diagonal(approx) == pytest.approx(errors, abs=1e-4)


def test_keeps_all_vectors_without_near_duplicates(spark):
    vectors = np.random.default_rng(4).standard_normal((200, 64))
    assert run_clustering(vectors, [0] * 200) == [(k, 0, k, True) for k in range(200)]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            originals,
            7 * rotate_to_cosine(originals, rng.uniform(0.925, 0.935, 1500), rng),
        ]
    )
    exact_degrees = exact_adjacency_matrix(vectors, [0] * 3000).sum(axis=1)
    degrees = np.array(
        [
            row[1]
            for row in run_clustering(
                vectors, [0] * 3000, SearchConfig(max_sample_rows=1000)
            )
        ]
    )
    assert (degrees <= exact_degrees).all()
    assert degrees.sum() >= 0.95 * exact_degrees.sum() > 1000


@pytest.mark.parametrize("part_rows", [8192, 60])
def test_dense_clusters_with_duplicates_match_brute_force(spark, part_rows):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((60, 24)))
    neighbours = rotate_to_cosine(
        centres[[0] * 150 + [1] * 30], rng.uniform(0.94, 1, 180), rng
    )
    vectors = np.vstack([centres, neighbours, neighbours[[0] * 40], 2 * centres[:5]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    adjacency = exact_adjacency_matrix(vectors, labels)
    component_ids = reference_component_ids(
        list(range(len(vectors))), lambda i, j: adjacency[i, j]
    )
    expected = [
        (k, adjacency[k].sum(), component_id, k == component_id)
        for k, component_id in enumerate(component_ids)
    ]
    assert (
        run_clustering(vectors, labels, SearchConfig(recall=1.0, part_rows=part_rows))
        == expected
    )


@pytest.mark.parametrize("mutual_cosine", [0.95, 0.91])
def test_finds_all_edges_when_one_cluster_has_a_third_of_rows(spark, mutual_cosine):
    rng = np.random.default_rng(5)
    background = l2_normalize(rng.standard_normal((4000, 64)))
    cluster = rotate_to_cosine(
        background[[0] * 2000], np.full(2000, math.sqrt(mutual_cosine)), rng
    )
    vectors = np.vstack([background, cluster])
    labels = [0] * 6000
    degrees = np.array([row[1] for row in run_clustering(vectors, labels)])
    exact_degrees = exact_adjacency_matrix(vectors, labels).sum(axis=1)
    assert degrees.sum() / exact_degrees.sum() == 1
    assert (degrees == exact_degrees).all()


def test_counts_each_edge_once_when_dense_region_spans_many_lists(spark):
    rng = np.random.default_rng(6)
    low_rank_vectors = l2_normalize(rng.standard_normal((3000, 3))) @ np.eye(3, 64)
    vectors = low_rank_vectors + 0.005 * rng.standard_normal(low_rank_vectors.shape)
    labels = [0] * 3000
    degrees = np.array([row[1] for row in run_clustering(vectors, labels)])
    assert (degrees == exact_adjacency_matrix(vectors, labels).sum(axis=1)).all()


def test_probe_count_preserves_recall_outside_dominant_cluster():
    rng = np.random.default_rng(7)
    background = l2_normalize(rng.standard_normal((2000, 64)))
    cluster = rotate_to_cosine(
        background[[0] * 9000], np.full(9000, math.sqrt(0.95)), rng
    )
    quantizer = Quantizer.fit(
        np.vstack([background[:1000], cluster]), 200, min_cosine=0.93, recall=0.98
    )
    pairs = background[1000:], rotate_to_cosine(
        background[1000:], np.full(1000, 0.93), rng
    )
    a, b = (quantizer.encode(side)[0] for side in pairs)
    assert ((a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)).mean() >= 0.97


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]] * 2
    rows = [(k, vector, 1) for k, vector in enumerate(invalid_vectors)]
    rows += [(20, [1, 0], None), (21, [1, 0], None), (None, [1, 0], 1), (22, [1, 0], 2)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1, 0], 1), (30, [1, 0], 1), (31, [3e38, -0.0], 1)]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    rows += [(40, [0, 0, 1], 1), (41, [0, 0.1, 1], 1), (50, [1e-40], 1), (51, [5], 1)]
    expected += [
        (40, 1, 40, True),
        (41, 1, 40, False),
        (50, 1, 50, True),
        (51, 1, 50, False),
    ]
    embeddings_df = with_conflicting_columns(make_df(SCHEMAS["embeddings"], rows))
    assert values(cluster_embeddings(embeddings_df)) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert values(cluster_embeddings(make_df(SCHEMAS["embeddings"], []))) == []


def test_sample_data_link_counts_match_brute_force(spark, sample_dir):
    ids, vectors, labels = zip(*values(read_table(spark, sample_dir, "embeddings")))
    actual = values(near_duplicate_embeddings(spark, sample_dir), "vec_id", "n_links")
    assert actual == list(zip(ids, exact_adjacency_matrix(vectors, labels).sum(axis=1)))
