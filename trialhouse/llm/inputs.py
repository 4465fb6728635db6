"""Read corpus tables from ``<data_dir>/<name>.parquet`` with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from trialhouse.sources.files import Folder
from trialhouse.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_SMALL_INPUT_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so expensive per-row work uses all cores."""
    df = read_table(spark, data_dir, name)
    if (
        Folder(spark, data_dir).size(f"{name}.parquet") > _SMALL_INPUT_BYTES
        or df.inputFiles()[1:]
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)
