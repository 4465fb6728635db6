"""Logistic regression on binary term features, shared by the supervised models.

Examples have a ``role`` (``train``, ``test`` or ``unlabelled``), a ``label`` and ``terms``.
Every term is hashed into a feature, with no minimum frequency. The regularisation parameter and
the coefficients are learned from the training rows only.
"""

from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    greatest,
    lit,
    log,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from trialhouse.functions.text import words
from trialhouse.learning.features import (
    build_binary_feature_stages,
    with_binary_features,
)
from trialhouse.plans.concurrency import run_concurrently
from trialhouse.schemas import KEY_COLUMN
from trialhouse.scratch import cached, materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

REG_PARAM_GRID = (0.1, 0.03, 0.01, 0.003)

_VALIDATION_MODULUS = 5
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 300
_MIN_PROBABILITY = 1e-9


class FitSummary(NamedTuple):
    """The tuned regularisation parameter, and the final fit's iteration count and convergence."""

    penalty: float
    iterations: int
    converged: bool


def text_terms() -> Column:
    """Tokenise the title and conditions into words."""
    return words(concat_ws(" ", "brief_title", "condition"))


def role(is_test: Column) -> Column:
    """Assign each row to a split based on its ``label`` and ``is_test``, which must not be null."""
    return when(col("label").isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)


def train(examples_df: DataFrame, path: str, min_labels: int) -> FitSummary | None:
    """Fit a model and save it to ``path``.

    Return None if the training set has fewer than ``min_labels`` distinct labels.
    """
    is_validation = (pmod(xxhash64(KEY_COLUMN), lit(_VALIDATION_MODULUS)) == 0).alias(
        "validates"
    )
    train_df = examples_df.where(col("role") == TRAIN)
    train_df = train_df.select(col("label").cast("string"), "terms", is_validation)
    # Every iteration runs one task per partition, so rebalance the partitions by data size.
    train_df = materialize(train_df.hint("rebalance"), "examples")
    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    if len(labels) < min_labels:
        return None
    indexer = StringIndexerModel.from_labels(labels, "label", "label_no")
    stages = build_binary_feature_stages(train_df, "features")
    with cached(
        with_binary_features(indexer.transform(train_df), *stages).drop(
            "label", "terms"
        )
    ) as features_df:
        reg_param = _tune_reg_param(features_df)
        model = _fit_logistic_regression(features_df, reg_param)
    PipelineModel([indexer, *stages, model]).save(path)
    iterations = model.summary.totalIterations
    return FitSummary(reg_param, iterations, iterations < _MAX_ITERATIONS)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add ``chances``, a map from each label of the saved model to its predicted probability."""
    indexer, *stages, model = PipelineModel.load(path).stages
    scored_df = model.setRawPredictionCol("").transform(
        with_binary_features(df, *stages)
    )
    probabilities = F.slice(vector_to_array(col("probability")), 1, len(indexer.labels))
    probability_by_label = map_from_arrays(lit(indexer.labels), probabilities)
    return scored_df.select(*df.columns, probability_by_label.alias("chances"))


def _fit_logistic_regression(
    features_df: DataFrame, reg_param: float
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        labelCol="label_no", regParam=reg_param, elasticNetParam=0.5
    )
    return estimator.setTol(_TOLERANCE).setMaxIter(_MAX_ITERATIONS).fit(features_df)


def _tune_reg_param(features_df: DataFrame) -> float:
    """Return the regularisation parameter with the lowest log loss on the validation split."""
    train_df = features_df.where("NOT validates")
    validation_df = features_df.where("validates")
    if train_df.isEmpty() or validation_df.isEmpty():
        return REG_PARAM_GRID[0]
    label_probability = vector_to_array(col("probability"))[col("label_no").cast("int")]
    log_loss = avg(-log(greatest(label_probability, lit(_MIN_PROBABILITY))))

    def evaluate(reg_param: float) -> tuple[float, float]:
        return (
            _fit_logistic_regression(train_df, reg_param)
            .transform(validation_df)
            .agg(log_loss)
            .first()[0],
            reg_param,
        )

    return min(
        run_concurrently(
            features_df.sparkSession, *(partial(evaluate, p) for p in REG_PARAM_GRID)
        )
    )[1]
