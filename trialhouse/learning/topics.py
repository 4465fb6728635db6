"""Cluster trials into research topics with k-means on hashed, weighted title and condition terms."""

import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    array_repeat,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    length,
    lit,
    size,
    unwrap_udt,
    when,
)

from trialhouse.functions.text import CANCER_SYNONYMS, words
from trialhouse.learning.evaluation import report_metrics
from trialhouse.learning.features import build_term_hasher
from trialhouse.operators.balance import repartition_if_needed, estimate_num_partitions
from trialhouse.operators.dashboard import top_k
from trialhouse.schemas import KEY_COLUMN
from trialhouse.scratch import cached
from trialhouse.sources.files import Folder

DEFAULT_NUM_TOPICS = 48

# Generic words for cancer, disease stage and studies, which do not identify a topic.
DOMAIN_STOP_WORDS = (
    *("cancer", "carcinoma", *CANCER_SYNONYMS),
    *("advanced", "metastatic", "recurrent", "refractory", "relapsed"),
    *("phase", "study", "trial"),
)

_TOPIC_NAMES_FILE = "names.json"
# Limits memory use: every task holds a dense centroid for each topic.
_FEATURE_BITS = 18
# Titles mostly describe the design, so condition terms, which name the subject, are upweighted.
_CONDITION_WEIGHT = 3
# Weight of a word found only in titles, relative to one found only in conditions.
_TITLE_WORD_WEIGHT = 0.2
_TOLERANCE = 1e-2
_MAX_ITERATIONS = 100
# Maximum words in a topic name, and each word's minimum frequency relative to the top word.
_NAME_WORDS, _MIN_NAME_SHARE = 3, 0.3


def trial_topics(
    trials_df: DataFrame, model_dir: str, topics: int = DEFAULT_NUM_TOPICS
) -> DataFrame:
    """Learn up to ``topics`` topics, save the model and assign a topic to each trial."""
    trials_df = repartition_if_needed(
        trials_df.select(KEY_COLUMN, "brief_title", "condition"), KEY_COLUMN
    )
    if not train_topics(trials_df, model_dir, topics):
        return trials_df.selectExpr(
            KEY_COLUMN, "int(NULL) AS topic_id", "string(NULL) AS topic"
        )
    return assign_topics(trials_df, model_dir)


def train_topics(
    trials_df: DataFrame, model_dir: str, topics: int = DEFAULT_NUM_TOPICS
) -> bool:
    """Fit and save the model. Return False if no trial has any keywords.

    Also saves the ``purity`` metric: the fraction of trials that contain their topic's top word.
    """
    spark = trials_df.sparkSession
    with cached(
        _with_terms(_repartition_for_caching(trials_df)).select("terms")
    ) as documents_df:
        documents_df = documents_df.where(size("terms") > 0)
        if documents_df.isEmpty():
            return False
        hasher = build_term_hasher(
            documents_df, "counts", binary=False, max_bits=_FEATURE_BITS
        )
        normalizer = Normalizer(inputCol="weighted", outputCol="features")
        stages = [
            hasher,
            _fit_term_weights(hasher, documents_df, trials_df),
            normalizer,
        ]
        with cached(
            PipelineModel(stages).transform(documents_df).select("terms", "features")
        ) as features_df:
            kmeans_model = KMeans(
                k=topics, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, seed=0
            ).fit(features_df)
            topic_names, n_with_top_word = _describe_topics(
                kmeans_model.transform(features_df), topics
            )
            purity = n_with_top_word / features_df.count()
    PipelineModel([*stages, kmeans_model]).save(model_dir)
    Folder(spark, model_dir).create_file(
        _TOPIC_NAMES_FILE, json.dumps(topic_names).encode()
    )
    iterations = kmeans_model.summary.numIter
    converged = iterations < _MAX_ITERATIONS
    report_metrics(
        spark, model_dir, purity=purity, iterations=iterations, converged=converged
    )
    return True


def assign_topics(trials_df: DataFrame, model_dir: str) -> DataFrame:
    """Return each trial's ``topic_id`` and, as ``topic``, the topic's most frequent words.

    Both are null for a trial that contains no words seen in training.
    """
    topic_names = json.loads(
        Folder(trials_df.sparkSession, model_dir).read_text(_TOPIC_NAMES_FILE)
    )
    has_known_word = array_max(unwrap_udt("features")["values"]) > 0
    assigned_df = PipelineModel.load(model_dir).transform(_with_terms(trials_df))
    assigned_df = assigned_df.select(
        KEY_COLUMN, when(has_known_word, col("prediction")).alias("topic_id")
    )
    return assigned_df.withColumn("topic", get(lit(topic_names), "topic_id"))


def _repartition_for_caching(trials_df: DataFrame) -> DataFrame:
    """Repartition the input if its partitions have too many rows to cache as terms and vectors.

    The cached data is many times larger than the source files. Sorting makes centroid
    initialisation reproducible across runs.
    """
    n_partitions = estimate_num_partitions(trials_df.sparkSession, trials_df.count())
    if n_partitions <= trials_df.rdd.getNumPartitions():
        return trials_df
    return trials_df.repartition(n_partitions).sortWithinPartitions(
        KEY_COLUMN, "brief_title", "condition"
    )


def _extract_keywords(column: str) -> Column:
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), *DOMAIN_STOP_WORDS]
    distinct_words = array_distinct(words(column))
    return F.filter(
        distinct_words, lambda word: (length(word) > 2) & ~word.isin(stop_words)
    )


def _with_terms(trials_df: DataFrame) -> DataFrame:
    condition_terms = flatten(
        array_repeat(_extract_keywords("condition"), _CONDITION_WEIGHT)
    )
    return trials_df.select(
        KEY_COLUMN,
        concat(_extract_keywords("brief_title"), condition_terms).alias("terms"),
    )


def _fit_term_weights(
    hasher: HashingTF, documents_df: DataFrame, trials_df: DataFrame
) -> ElementwiseProduct:
    """Weight each term by its IDF and by the fraction of its trials that have it in a condition."""
    conditions_df = trials_df.select(_extract_keywords("condition").alias("terms"))
    overall_idf, condition_idf = (
        IDF(inputCol="counts").fit(hasher.transform(df))
        for df in (documents_df, conditions_df)
    )
    # Derive document frequencies from the IDF vectors, which transfer from the JVM in bulk.
    overall_doc_freq, condition_doc_freq = (
        np.round((model.numDocs + 1) / np.exp(model.idf.toArray()) - 1)
        for model in (overall_idf, condition_idf)
    )
    condition_ratio = condition_doc_freq / np.maximum(overall_doc_freq, 1)
    weights = (1 + overall_idf.idf.toArray()) * np.maximum(
        condition_ratio, _TITLE_WORD_WEIGHT
    )
    scaling_vector = Vectors.dense(weights * (overall_doc_freq > 0))
    return ElementwiseProduct(
        scalingVec=scaling_vector, inputCol="counts", outputCol="weighted"
    )


def _describe_topics(assigned_df: DataFrame, topics: int) -> tuple[list[str], int]:
    """Return the topic names and the number of trials that contain their topic's top word."""
    term_frequency = size("terms") - size(array_remove("terms", col("word")))
    word_counts_df = (
        assigned_df.select(
            "prediction", "terms", explode(array_distinct("terms")).alias("word")
        )
        .groupBy("prediction", "word")
        .agg(F.sum(term_frequency).alias("mentions"), count("*").alias("trials"))
    )
    top_words_df = top_k(
        word_counts_df, _NAME_WORDS, [desc("mentions"), asc("word")], ["prediction"]
    )
    rows_by_topic = [[] for _ in range(topics)]
    for row in sorted(
        top_words_df.collect(), key=lambda row: (-row.mentions, row.word)
    ):
        rows_by_topic[row.prediction].append(row)
    topic_names = [
        ", ".join(
            row.word
            for row in rows
            if row.mentions >= _MIN_NAME_SHARE * rows[0].mentions
        )
        for rows in rows_by_topic
    ]
    return topic_names, sum(rows[0].trials for rows in rows_by_topic if rows)
