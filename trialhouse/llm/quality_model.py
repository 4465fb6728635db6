"""Document quality classifier: logistic regression on character and repetition features."""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from trialhouse.llm.frames import bounded_sample
from trialhouse.llm.tasks import ship_library
from trialhouse.scratch import materialize

MAX_EXAMPLES = 50_000

_BYTE_CLASSES = (
    *map(str.encode, (string.ascii_lowercase, string.ascii_uppercase, string.digits)),
    *map(str.encode, " \t\n" + string.punctuation),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_N_FEATURES = len(_BYTE_CLASSES) + 5
_L2_PENALTY = 1.0
_TOLERANCE = 1e-8


def extract_text_features(text: bytes) -> np.ndarray:
    """Return features for byte class frequencies, word count, word length and repetition."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    words, lines = text.split(), text.splitlines()
    text_stats = (
        math.log1p(len(words)),
        math.log1p(len(text) / max(len(words), 1)),
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / max(len(lines), 1),
        min(len(zlib.compress(text, 1)) / max(len(text), 1), 1.0),
    )
    return np.append(np.sqrt(byte_freqs @ _BYTE_CLASS_MATRIX), text_stats)


@dataclass(frozen=True)
class QualityModel:
    """Weights for :func:`extract_text_features`, and the training set's log odds of good text."""

    weights: tuple[float, ...]
    intercept: float
    prior_log_odds: float

    def evidence(self, text: Column) -> Column:
        """Return the log likelihood ratio of good to bad quality, or null for null or blank text.

        Add the log odds of any prior to get the posterior log odds.
        """
        weights = np.array(self.weights)
        offset = self.intercept - self.prior_log_odds

        @arrow_udf("double")
        def log_likelihood_ratio(texts: pa.Array) -> pa.Array:
            contents = (text.as_py() or b"" for text in texts)
            ratios = [
                extract_text_features(c) @ weights + offset if c.strip() else None
                for c in contents
            ]
            return pa.array(ratios, pa.float64())

        return log_likelihood_ratio(text.cast("binary"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on a sample of at most ``max_examples`` labels, where ``quality`` 1 means good.

    Null labels and labels with no matching document are dropped. L2 regularization keeps the
    weights finite if the classes are separable. The weights are zero if either class is missing.
    """
    spark = docs.sparkSession
    ship_library(spark)

    @arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        vectors = [
            extract_text_features(text.as_py() or b"").astype(np.float32)
            for text in texts
        ]
        return pa.array(vectors, pa.list_(pa.float32()))

    labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = bounded_sample(labels, "doc_id", max_examples, labels.count())
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "quality", features(col("text").cast("binary"))
    )
    _, quality, vectors = (
        materialize(examples, "examples").limit(max_examples).toArrow().columns
    )
    feature_matrix = (
        vectors.combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    return _fit_logistic_regression(
        feature_matrix.astype(np.float64), quality.to_numpy() > 0
    )


def _fit_logistic_regression(features: np.ndarray, is_good: np.ndarray) -> QualityModel:
    """Fit on standardized features using Newton's method with backtracking line search."""
    prior_log_odds = math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    if is_good.all() or not is_good.any():
        return QualityModel((0.0,) * _N_FEATURES, prior_log_odds, prior_log_odds)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    x = np.column_stack([np.ones(len(is_good)), (features - mean) / scale])

    def loss(w: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(is_good, -1, 1) * (x @ w)).sum()
            + _L2_PENALTY * w @ w / 2
        )

    w, step = np.zeros(x.shape[1]), np.ones(1)
    while np.abs(step).max() > _TOLERANCE:
        p = (1 + np.tanh(x @ w / 2)) / 2
        hessian = (x.T * (p * (1 - p))) @ x + _L2_PENALTY * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - is_good) + _L2_PENALTY * w)
        while loss(w - step) > loss(w):
            step /= 2
        w -= step
    weights = w[1:] / scale
    return QualityModel(
        tuple(weights.tolist()), float(w[0] - mean @ weights), prior_log_odds
    )
