"""Model evaluation on held-out data."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, floor

from trialhouse.sources.files import Folder

METRICS_FILE = "metrics.json"

_SCORE_BINS = 10_000

_log = logging.getLogger(__name__)


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Compute the ROC AUC for 0/1 labels, or return None if either class is absent.

    Probabilities are grouped into 10,000 bins, so one small aggregation replaces a global sort.
    """
    bins_df = df.groupBy(floor(col(probability_col) * _SCORE_BINS)).agg(
        count_if(col(label_col) == 1), count_if(col(label_col) == 0)
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(bins_df.collect()):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def report_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | bool | None
) -> None:
    """Log the training and evaluation metrics and save them in the model directory."""
    level = logging.INFO if metrics["converged"] else logging.WARNING
    _log.log(level, "%s: %s", model_dir, metrics)
    Folder(spark, model_dir).create_file(METRICS_FILE, json.dumps(metrics).encode())
