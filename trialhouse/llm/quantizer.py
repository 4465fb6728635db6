"""An inverted file index with product-quantized residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011).
"""

import math
from dataclasses import dataclass

import numpy as np

NO_LIST = -1

_NUM_SUBSPACES = 16
_NUM_CODEWORDS = 64
_ROWS_PER_CODEWORD = 64
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096
_BLOCK_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Quantizer:
    """Coarse ``centroids``, one codebook per subspace, and the inverted list probe settings.

    Matching vectors are at most ``radius`` apart. A vector within ``radius`` of its centroid is an
    *inlier*, as is typical in a dense cluster. Every vector probes all centroids within twice the
    radius, so every match of an inlier probes that inlier's list. Outliers also probe their
    ``probes`` nearest lists.

    Only the first ``dimensions`` components of a vector are used, or all if there are fewer.
    Truncation never increases the distance between vectors.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int
    dimensions: int
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
    ) -> "Quantizer":
        """Train on unit vectors, and calibrate ``probes`` to reach ``recall`` at ``min_cosine``.

        Training vectors are biased toward the centroids fitted on them, so part of the sample is
        held out for calibration. Inliers need no extra probes, so calibration uses the outliers.
        """
        rng = np.random.default_rng(0)
        sample, n_holdout = rng.permutation(sample), min(
            len(sample) // 4, _CALIBRATION_PAIRS
        )
        width = math.ceil(sample.shape[1] / _NUM_SUBSPACES) * _NUM_SUBSPACES
        points = _pad(sample[n_holdout:], width)
        centroids = _merge_similar_centroids(
            _k_means(points, min(n_lists, len(points)), rng), min_cosine
        )
        points = rng.permutation(points)[: _NUM_CODEWORDS * _ROWS_PER_CODEWORD]
        residuals = points - centroids[_nearest_centroids(points, centroids)]
        codebooks = [
            _k_means(subspace, _NUM_CODEWORDS, rng)
            for subspace in _split_subspaces(residuals)
        ]
        radius = math.sqrt(2 - 2 * min_cosine)
        holdout = sample[: n_holdout or None]
        points = _pad(holdout, width)
        is_outlier = (
            np.linalg.norm(
                points - centroids[_nearest_centroids(points, centroids)], axis=1
            )
            > radius
        )
        pairs = _generate_calibration_pairs(
            min_cosine, holdout[is_outlier] if is_outlier.any() else holdout, rng
        )
        probes = _calibrate_num_probes(
            centroids, *(_pad(side, width) for side in pairs), recall
        )
        return cls(centroids, np.array(codebooks), probes, sample.shape[1], radius)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probe lists (assigned list first), PQ codes and quantization error.

        The number of lists varies by vector, so rows are padded with ``NO_LIST``.
        """
        points = _pad(vectors, self.centroids.shape[1])
        lists = self._lists(points)
        subspaces = _split_subspaces(points - self.centroids[lists[:, 0]])
        codes = np.array(
            [
                _nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return lists, codes.T, np.sqrt(np.square(subspaces - decoded).sum(axis=(0, 2)))

    def distances(
        self, queries: np.ndarray, list_ids: np.ndarray | int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from unquantized queries to vectors encoded in ``list_ids``.

        Each query's dot products with all codewords are precomputed as a lookup table.
        """
        points = _pad(queries, self.centroids.shape[1])
        unique_lists, list_index = np.unique(
            np.broadcast_to(list_ids, len(codes)), return_inverse=True
        )
        centroids = self.centroids[unique_lists]
        dot_products = (centroids @ points.T)[list_index]
        for lookup_table, subspace_codes in zip(
            self.codebooks @ _split_subspaces(points).swapaxes(1, 2), codes.T
        ):
            dot_products += lookup_table[subspace_codes]
        residuals = self.codebooks[np.arange(_NUM_SUBSPACES), codes].reshape(
            -1, points.shape[1]
        )
        decoded_sq_norms = np.square(centroids[list_index] + residuals).sum(axis=1)
        return (
            np.square(points).sum(axis=1)[:, None]
            + decoded_sq_norms
            - 2 * dot_products.T
        )

    def _lists(self, points: np.ndarray) -> np.ndarray:
        list_ids, counts = [], []
        for start in range(0, len(points), _BLOCK_ROWS):
            distances = _squared_distances(
                points[start : start + _BLOCK_ROWS], self.centroids
            )
            n_in_range = (
                distances <= (2 * self.radius) ** 2 + _ROUNDING_TOLERANCE
            ).sum(axis=1)
            is_inlier = distances.min(axis=1) <= self.radius**2
            counts.append(
                np.where(is_inlier, n_in_range, np.maximum(n_in_range, self.probes))
            )
            list_ids.append(
                distances.argsort()[
                    np.arange(len(self.centroids)) < counts[-1][:, None]
                ]
            )
        counts = np.concatenate(counts)
        lists = np.full((len(points), counts.max()), NO_LIST, np.int32)
        lists[np.arange(counts.max()) < counts[:, None]] = np.concatenate(list_ids)
        return lists


def _pad(vectors: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((len(vectors), width), np.float32)
    padded[:, : vectors.shape[1]] = vectors
    return padded


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), _NUM_SUBSPACES, -1).swapaxes(0, 1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    distances = a @ (-2 * b.swapaxes(-1, -2))
    distances += np.square(a).sum(axis=-1)[..., :, None]
    distances += np.square(b).sum(axis=-1)[..., None, :]
    return distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = []
    for start in range(0, len(points), _BLOCK_ROWS):
        distances = _squared_distances(points[start : start + _BLOCK_ROWS], centroids)
        assignments.append(distances.argmin(1))
    return np.concatenate(assignments)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.choice(points, k, replace=k > len(points))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, column, k) for column in points.T]
        )
        sizes = np.bincount(assignments, minlength=k)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _merge_similar_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Replace each group of near-duplicate centroids with its mean.

    K-means splits a dense cluster into many lists, and each of its vectors would otherwise be
    shuffled to all of them.
    """
    merged = []
    while len(centroids):
        norms = np.linalg.norm(centroids, axis=1)
        is_similar = centroids @ centroids[0] >= min_cosine * norms * norms[0]
        is_similar[0] = True
        merged.append(centroids[is_similar].mean(axis=0))
        centroids = centroids[~is_similar]
    return np.array(merged)


def _generate_calibration_pairs(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple:
    """Pair sampled vectors with randomly rotated copies at the given cosine similarity."""
    anchors = rng.choice(sample, _CALIBRATION_PAIRS)
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _calibrate_num_probes(
    centroids: np.ndarray, a: np.ndarray, b: np.ndarray, recall: float
) -> int:
    """Return the probe count at which one vector probes the other's list in ``recall`` of pairs."""
    required_probes = []
    for start in range(0, len(a), _BLOCK_ROWS):
        side_distances = (
            _squared_distances(side[start : start + _BLOCK_ROWS], centroids)
            for side in (a, b)
        )
        distances = np.array(list(side_distances))
        other_list_distance = np.take_along_axis(
            distances, distances[::-1].argmin(2, keepdims=True), axis=2
        )
        required_probes.append(
            (distances <= other_list_distance).sum(axis=2).min(axis=0)
        )
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))
