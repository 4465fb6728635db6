"""CSV exports in the standard dialect: UTF-8, a header row and minimal quoting."""

from pyspark.sql import DataFrame, SparkSession

from trialhouse.scratch import cached
from trialhouse.sources.files import Folder
from trialhouse.sources.tables import VersionedTable

# By default Spark escapes quotes with a backslash, trims whitespace and writes empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class CsvTable(VersionedTable):
    """A versioned table stored as CSV files that are replaced atomically."""

    file_format = "csv"
    file_options = CSV_OPTIONS


def export_csv(df: DataFrame, output_dir: str) -> str | None:
    """Write a sorted, limited DataFrame as one CSV file in a new directory and return its path.

    If the DataFrame is empty, write nothing and return None.
    """
    with cached(df.coalesce(1)) as coalesced_df:
        if coalesced_df.isEmpty():
            return None
        coalesced_df.write.options(**CSV_OPTIONS).csv(output_dir)
    output_folder = Folder(df.sparkSession, output_dir)
    return output_folder.child(output_folder.last_name("*.csv"))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exported CSV files. Nulls and empty strings are both read as null."""
    return spark.read.options(**CSV_OPTIONS).csv(path, schema)
