"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace

from trialhouse.llm import packing
from trialhouse.llm.embedding_dedup import cluster_embeddings
from trialhouse.llm.frames import is_holdout
from trialhouse.llm.inputs import read_repartitioned, read_table
from trialhouse.llm.language_id import identify_language, fit_language_profiles
from trialhouse.llm.line_dedup import dedup_lines
from trialhouse.llm.mixing import MixConfig, allocate_copies
from trialhouse.llm.quality import score_quality, url_host, url_section
from trialhouse.llm.quality_model import QualityModel, fit_quality_model
from trialhouse.llm.simhash_dedup import cluster_by_simhash
from trialhouse.llm.token_files import read_token_files, write_token_files
from trialhouse.llm.tokens import Vocabulary
from trialhouse.llm.warc_reader import extract_archived_pages, read_warc
from trialhouse.llm.warc_writer import write_warc
from trialhouse.scratch import new_scratch_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_copies=3)

# Matches non-visible HTML: scripts, styles, comments and the tags themselves.
_MARKUP = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>"


def training_vocabulary() -> Vocabulary:
    """Load the vocabulary used to tokenize training data."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files and read it back, one row per document."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, training_vocabulary()
    )
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's best-fit packing position and a checksum of its token ids."""
    docs = read_repartitioned(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(docs, training_vocabulary())
    piece_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(piece_checksums, packing.estimate_num_shards(docs))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its duplicate cluster."""
    return cluster_by_simhash(read_repartitioned(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` documents are excluded from training."""
    docs = read_repartitioned(spark, data_dir, "documents").withColumn(
        "held_out", is_holdout()
    )
    profiles = fit_language_profiles(docs.where(~col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archive_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives and read them back, one row per record."""
    path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return extract_archived_pages(read_warc(spark, path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so source and language act as host and path."""
    docs = read_repartitioned(spark, data_dir, "documents")
    scores = score_quality(
        docs, _train_quality_model(spark, data_dir), col("source"), col("lang")
    )
    return scores.withColumn("held_out", is_holdout())


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its visible text and the host and section of its URL."""
    visible_text = regexp_replace(regexp_replace("html", _MARKUP, " "), " +", " ")
    pages = read_repartitioned(spark, data_dir, "pages")
    docs = pages.select(
        col("page_id").alias("doc_id"), visible_text.alias("text"), "url"
    )
    url_parts = url_host(col("url")), url_section(col("url"))
    scores = score_quality(docs, _train_quality_model(spark, data_dir), *url_parts)
    return scores.withColumnRenamed("doc_id", "page_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label near duplicates and the first id in its cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in earlier documents from each document's text."""
    return dedup_lines(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return allocate_copies(
        read_repartitioned(spark, data_dir, "documents"), TRAINING_MIX
    )


def _train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").where(~is_holdout())
    return fit_quality_model(read_repartitioned(spark, data_dir, "documents"), labels)
