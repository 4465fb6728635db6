"""Input tables, each read from ``<data_dir>/<table_name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from trialhouse import schemas

INPUT_SCHEMAS = {
    "trials": schemas.TRIALS_SCHEMA,
    "load_runs": schemas.LOAD_RUNS_SCHEMA,
    "study_pages": schemas.STUDY_PAGES_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "load_rows": schemas.LOAD_ROWS_SCHEMA,
    "filter_states": schemas.FILTER_STATES_SCHEMA,
    "country_places": schemas.COUNTRY_PLACES_SCHEMA,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )
