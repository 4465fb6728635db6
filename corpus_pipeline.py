"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage's output is materialized as Parquet and read back by the next, so losing an executor only
reruns its own tasks. All stages except the last preserve their input columns, including extra ones.
Every stage processes full texts and returns an empty result for empty input. See the operators'
docstrings for tie-breaking and duplicate row handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trialhouse.llm.inputs import read_repartitioned
from trialhouse.llm.language_id import (
    filter_known_languages,
    fit_language_profiles,
    fit_language_thresholds,
)
from trialhouse.llm.line_dedup import drop_repeated_lines
from trialhouse.llm.mixing import mix_documents
from trialhouse.llm.packing import assemble_sequences, pack_documents
from trialhouse.llm.queries import TRAINING_MIX, training_vocabulary
from trialhouse.llm.simhash_dedup import drop_near_duplicates
from trialhouse.scratch import materialize
from trialhouse.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Language profiles are fitted on rows with a ``lang`` label; if there are none, all rows are
    dropped. Score thresholds are fitted on a held-out subset of the labelled rows.
    """
    return filter_known_languages(
        docs, fit_language_profiles(docs), thresholds=fit_language_thresholds(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in earlier documents, drop documents left blank, and recompute ``n_chars``.

    Rows with a null text or id pass through. Rows sharing an id are not deduplicated against each other.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, emitting each up to three times with its original id.

    A null source is treated as a separate source.
    """
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces into sequences. A null text yields only the end token."""
    return pack_documents(docs, training_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the pieces with token ids and sequence positions."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the sequences, one Parquet row each"
    )
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
