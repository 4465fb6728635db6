"""Predict the risk that a trial is terminated or withdrawn instead of completed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    least,
    lit,
    lower,
    size,
    transform,
    trim,
    upper,
    when,
    year,
)

from trialhouse.functions.dates import parse_iso_date
from trialhouse.functions.lists import distinct_countries
from trialhouse.learning import classifier
from trialhouse.learning.evaluation import area_under_roc, report_metrics
from trialhouse.operators.balance import repartition_if_needed
from trialhouse.schemas import KEY_COLUMN

# Terminal trial statuses.
EARLY_STOP_STATUSES = ("terminated", "withdrawn")
COMPLETED = "completed"

_COUNTRY_COUNT_CAP = 5


class RiskScores(NamedTuple):
    """Risk scores for all trials, and the ROC AUC if the test set contains both classes."""

    risks: DataFrame
    area_under_roc: float | None


def predict_early_stop(
    trials_df: DataFrame, model_dir: str, test_from_year: int
) -> RiskScores:
    """Train on the ended trials that started before ``test_from_year``, and score all trials."""
    status = lower(trim("overall_status"))
    is_test = coalesce(year(parse_iso_date("start_date")) >= test_from_year, lit(True))
    examples_df = (
        repartition_if_needed(trials_df, KEY_COLUMN)
        .withColumn(
            "label",
            when(status.isin(*EARLY_STOP_STATUSES), 1).when(status == COMPLETED, 0),
        )
        .withColumns({"role": classifier.role(is_test), "terms": _feature_terms()})
    )
    output_columns = (KEY_COLUMN, "role", "label", "risk")
    fit_summary = classifier.train(examples_df, model_dir, min_labels=2)
    if not fit_summary:
        unscored_df = examples_df.withColumn("risk", lit(None).cast("double"))
        return RiskScores(unscored_df.select(*output_columns), None)
    risks_df = score_risk(examples_df, model_dir).select(*output_columns)
    auc = area_under_roc(
        risks_df.where(col("role") == classifier.TEST), "risk", "label"
    )
    report_metrics(
        trials_df.sparkSession, model_dir, area_under_roc=auc, **fit_summary._asdict()
    )
    return RiskScores(risks_df, auc)


def score_risk(trials_df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's predicted probability of an early stop as ``risk``."""
    scored_df = classifier.score(
        trials_df.withColumn("terms", _feature_terms()), model_dir
    )
    return scored_df.withColumn("risk", col("chances")["1"]).drop("terms", "chances")


def _feature_terms() -> Column:
    """Build the features known at trial start: words, study type, countries and country count."""
    countries = coalesce(distinct_countries(), array())
    design_terms = array(
        concat_ws("=", lit("<type>"), upper(trim("study_type"))),
        concat_ws(
            "=", lit("<countries>"), least(size(countries), lit(_COUNTRY_COUNT_CAP))
        ),
    )
    country_terms = transform(
        countries, lambda country: concat_ws("=", lit("<country>"), country)
    )
    return concat(classifier.text_terms(), design_terms, country_terms)
