import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_df, collect_sorted, trial, values
from trialhouse.learning.early_stop import predict_early_stop, score_risk
from trialhouse.learning.evaluation import METRICS_FILE, area_under_roc
from trialhouse.learning.study_type import impute_study_type, predict_study_type
from trialhouse.learning.topics import assign_topics, trial_topics
from trialhouse.operators.balance import TASK_ROWS_SETTING
from trialhouse.schemas import TRIALS_SCHEMA
from trialhouse.sources.inputs import read_input

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sample_trials(spark, data_root):
    return read_input(spark, str(data_root / "sf0.01"), "trials")


@pytest.fixture
def model_dir(tmp_path):
    return str(tmp_path / "model")


def make_numbered_trials(*attributes: dict):
    return make_df(
        TRIALS_SCHEMA,
        [trial(f"T{n:02}", **overrides) for n, overrides in enumerate(attributes)],
    )


def metrics(model_dir: str) -> dict:
    return json.loads(Path(model_dir, METRICS_FILE).read_text())


def test_study_type_model_beats_majority_class_baseline(sample_trials, model_dir):
    predictions_df, accuracy = impute_study_type(
        sample_trials, model_dir, test_year=2024
    )
    rows = values(predictions_df, "role", "label", "predicted_type", "confidence")
    held_out = [
        (label, predicted) for role, label, predicted, _ in rows if role == "test"
    ]
    majority_count = max(Counter(label for label, _ in held_out).values())
    assert len(rows) == sample_trials.count()
    assert all(1 / 3 <= row[3] <= 1 for row in rows)
    assert accuracy == pytest.approx(sum(a == b for a, b in held_out) / len(held_out))
    assert accuracy > majority_count / len(held_out) + 0.1
    assert (
        metrics(model_dir)["accuracy"] == accuracy and metrics(model_dir)["converged"]
    )


def test_rare_token_can_determine_prediction(spark, model_dir):
    trials_df = spark.range(20_000).selectExpr(
        "string(id) AS nct_id",
        "CASE WHEN id < 10 THEN 'chordoma' WHEN id % 3 = 0 THEN 'registry' END AS condition",
        "if(condition IS NULL, 'INTERVENTIONAL', 'OBSERVATIONAL') AS study_type",
        "'A study' AS brief_title",
        "'2020' AS start_date",
    )
    impute_study_type(trials_df, model_dir, test_year=2024)
    predictions_df = predict_study_type(
        make_numbered_trials({"condition": "Chordoma"}, {"condition": "Other"}),
        model_dir,
    )
    assert collect_sorted(predictions_df.orderBy("nct_id"), "predicted_type") == [
        "OBSERVATIONAL",
        "INTERVENTIONAL",
    ]


def test_model_uses_only_features_seen_in_training(spark, model_dir):
    trials_df = spark.range(3_000).selectExpr(
        "string(id) AS nct_id",
        "if(id % 3 = 0, 'registry', 'dose') AS condition",
        "if(id % 3 = 0, 'OBSERVATIONAL', 'INTERVENTIONAL') AS study_type",
        "concat('drug', id) AS brief_title",
        "'2020' AS start_date",
    )
    impute_study_type(trials_df, model_dir, test_year=2024)
    assert 2_400 < PipelineModel.load(model_dir).stages[-1].numFeatures <= 3_002
    new_trials_df = make_numbered_trials(
        {"condition": "Registry", "brief_title": "unseen"}, {"condition": "Dose"}
    )
    predictions_df = predict_study_type(new_trials_df, model_dir).orderBy("nct_id")
    assert collect_sorted(predictions_df, "predicted_type") == [
        "OBSERVATIONAL",
        "INTERVENTIONAL",
    ]


def test_held_out_labels_do_not_leak_and_saved_model_scores_new_trials(model_dir):
    trials_df = make_numbered_trials(
        *[{"brief_title": "dose", "study_type": " interventional "}] * 5,
        *[{"brief_title": "registry", "study_type": "OBSERVATIONAL"}] * 5,
        *[
            {
                "brief_title": "dose",
                "study_type": "EXPANDED_ACCESS",
                "start_date": "2024",
            }
        ]
        * 30,
        {"brief_title": "dose", "study_type": "other", "start_date": "2024-01-01"},
    )
    predictions_df = impute_study_type(trials_df, model_dir, test_year=2024).suggestions
    assert set(values(predictions_df, "role", "label", "predicted_type")) == {
        ("train", "INTERVENTIONAL", "INTERVENTIONAL"),
        ("train", "OBSERVATIONAL", "OBSERVATIONAL"),
        ("test", "EXPANDED_ACCESS", "INTERVENTIONAL"),
        ("unlabelled", None, "INTERVENTIONAL"),
    }
    new_predictions_df = predict_study_type(
        make_numbered_trials({"condition": "Registry"}), model_dir
    )
    assert values(new_predictions_df, "predicted_type") == ["OBSERVATIONAL"]


@pytest.mark.parametrize("stated, confidence", [("OBSERVATIONAL", 1.0), (None, None)])
def test_imputation_handles_at_most_one_label_and_no_text(
    model_dir, stated, confidence
):
    predictions_df, accuracy = impute_study_type(
        make_numbered_trials({"study_type": stated}, {}), model_dir, 2024
    )
    assert (
        values(predictions_df, "predicted_type", "confidence")
        == [(stated, confidence)] * 2
    )
    assert accuracy is None


def test_risk_model_meets_auc_threshold_on_held_out_trials(sample_trials, model_dir):
    risks_df, auc = predict_early_stop(sample_trials, model_dir, test_from_year=2020)
    rows = values(risks_df, "role", "label", "risk")
    completed_risks, stopped_risks = (
        [row[2] for row in rows if row[:2] == ("test", label)] for label in (0, 1)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in stopped_risks
        for neg in completed_risks
    )
    assert all(0 <= row[2] <= 1 for row in rows)
    assert auc == pytest.approx(
        u_statistic / len(stopped_risks) / len(completed_risks), abs=1e-3
    )
    assert auc >= 0.6 and metrics(model_dir)["converged"]
    status_only_df = make_numbered_trials(
        {"overall_status": "TERMINATED"}, {"overall_status": "COMPLETED"}
    )
    assert len(set(values(score_risk(status_only_df, model_dir), "risk"))) == 1


def test_risk_is_null_when_training_set_has_single_class(model_dir):
    trials_df = make_numbered_trials(
        {"overall_status": " Withdrawn ", "start_date": "2019-12-31"},
        {"overall_status": "COMPLETED", "start_date": "2020-01-01"},
        {"overall_status": "COMPLETED", "start_date": "2010"},
        {"overall_status": "RECRUITING", "start_date": "2010-01-01"},
    )
    assert values(
        predict_early_stop(trials_df, model_dir, test_from_year=2020).risks
    ) == [
        ("T00", "train", 1, None),
        ("T01", "test", 0, None),
        ("T02", "test", 0, None),
        ("T03", "unlabelled", None, None),
    ]


def test_auc_gives_ties_half_credit():
    df = make_df("p double, y int", [(0.1, 0), (0.5, 0), (0.5, 1), (1.0, 1)])
    assert area_under_roc(df, "p", "y") == 0.875
    assert area_under_roc(df.where("y = 1"), "p", "y") is None


def test_topic_model_recovers_known_clusters_and_assigns_unseen_trials(model_dir):
    conditions = ["Breast Carcinoma", "Hodgkin Lymphoma", "Uveal Melanoma"]
    titles = ["A study of exercise", "A study of diet", "A study of sleep", None]
    trial_attributes = [
        {"condition": c, "brief_title": t} for c in conditions for t in titles * 3
    ]
    topic_names = [
        row[2]
        for row in values(
            trial_topics(
                make_numbered_trials(*trial_attributes, {}), model_dir, topics=3
            )
        )
    ]
    assert topic_names == ["breast"] * 12 + ["hodgkin, lymphoma"] * 12 + [
        "melanoma, uveal"
    ] * 12 + [None]
    unseen_topics_df = assign_topics(
        make_numbered_trials({"brief_title": "Vaccine for lymphoma"}), model_dir
    )
    assert "lymphoma" in values(unseen_topics_df, "topic")[0]


def test_most_sample_trials_contain_top_term_of_their_topic(sample_trials, model_dir):
    topics_df = (
        trial_topics(sample_trials, model_dir)
        .dropna()
        .join(sample_trials.fillna(""), "nct_id")
    )
    has_top_term = [
        topic.split(", ")[0] in re.findall(r"[^\W_]+", f"{title} {condition}".lower())
        for topic, title, condition in values(
            topics_df, "topic", "brief_title", "condition"
        )
    ]
    assert metrics(model_dir)["purity"] == pytest.approx(
        sum(has_top_term) / len(has_top_term), abs=0.01
    )
    assert metrics(model_dir)["purity"] > 0.85 and metrics(model_dir)["converged"]


def test_kmeans_partition_sizes_are_bounded(spark, configure, monkeypatch, model_dir):
    configure({TASK_ROWS_SETTING: "100"})
    num_partitions = spark.sparkContext.defaultParallelism
    partition_sizes = []
    original_fit = KMeans.fit

    def spy_fit(self, df):
        partition_sizes.extend(
            values(df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_fit(self, df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    trials_df = spark.range(
        300 * num_partitions, numPartitions=num_partitions
    ).selectExpr(
        "string(id) AS nct_id",
        "if(id % 2 = 0, 'Melanoma', 'Lymphoma') AS condition",
        "'A study' AS brief_title",
    )
    topics_df = trial_topics(trials_df, model_dir, topics=2)
    assert Counter(values(topics_df, "topic")) == {
        "lymphoma": 150 * num_partitions,
        "melanoma": 150 * num_partitions,
    }
    assert sum(partition_sizes) == 300 * num_partitions and max(partition_sizes) < 150


def test_topic_is_null_without_distinguishing_terms(model_dir):
    identical_trials_df = make_numbered_trials(*[{"condition": "Cancer"}] * 3)
    assert (
        values(trial_topics(identical_trials_df, model_dir), "topic_id", "topic")
        == [(None, None)] * 3
    )
