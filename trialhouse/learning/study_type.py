"""Impute missing study types from trial titles and conditions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    expr,
    lit,
    map_keys,
    map_values,
    trim,
    upper,
    when,
)

from trialhouse.learning import classifier
from trialhouse.learning.evaluation import report_metrics
from trialhouse.operators.balance import repartition_if_needed
from trialhouse.schemas import KEY_COLUMN

# The study types defined by the registry.
STUDY_TYPES = ("INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS")


class ImputationResult(NamedTuple):
    """Predictions for all trials, and the test accuracy if the test set is not empty."""

    suggestions: DataFrame
    accuracy: float | None


def impute_study_type(
    trials_df: DataFrame, model_dir: str, test_year: int
) -> ImputationResult:
    """Train on the labelled trials, except those starting in ``test_year``, and score all trials."""
    normalized_type = upper(trim("study_type"))
    in_test_year = coalesce(col("start_date").startswith(str(test_year)), lit(False))
    examples_df = (
        repartition_if_needed(trials_df, KEY_COLUMN)
        .withColumn("label", when(normalized_type.isin(*STUDY_TYPES), normalized_type))
        .withColumns(
            {"role": classifier.role(in_test_year), "terms": classifier.text_terms()}
        )
    )
    output_columns = (KEY_COLUMN, "role", "label", "predicted_type", "confidence")
    fit_summary = classifier.train(examples_df, model_dir, min_labels=1)
    if not fit_summary:
        null_columns = {
            "predicted_type": expr("string(NULL)"),
            "confidence": expr("double(NULL)"),
        }
        return ImputationResult(
            examples_df.withColumns(null_columns).select(*output_columns), None
        )
    predictions_df = predict_study_type(examples_df, model_dir).select(*output_columns)
    is_correct = (col("predicted_type") == col("label")).cast("int")
    accuracy = (
        predictions_df.where(col("role") == classifier.TEST)
        .agg(avg(is_correct))
        .first()[0]
    )
    report_metrics(
        trials_df.sparkSession, model_dir, accuracy=accuracy, **fit_summary._asdict()
    )
    return ImputationResult(predictions_df, accuracy)


def predict_study_type(trials_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted_type`` and its probability as ``confidence``."""
    scored_df = classifier.score(
        trials_df.withColumn("terms", classifier.text_terms()), model_dir
    )
    top_class = array_max(arrays_zip(map_values("chances"), map_keys("chances")))
    prediction_columns = {
        "predicted_type": top_class["1"],
        "confidence": top_class["0"],
    }
    return scored_df.withColumns(prediction_columns).drop("terms", "chances")
