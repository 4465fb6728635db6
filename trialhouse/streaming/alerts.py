"""Alerts for saved filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from trialhouse.operators.balance import repartition_if_needed
from trialhouse.operators.saved_filters import match_saved_filters
from trialhouse.schemas import FILTER_STATES_SCHEMA, KEY_COLUMN, STUDY_COLUMNS
from trialhouse.sources.tables import KeyedTable
from trialhouse.streaming.job import StreamJob


class FilterAlerts(StreamJob):
    """Stores one alert per filter and trial, with the earliest ``landed_at`` of its matching rows.

    Alerts are retained even if later rows no longer match. Filters are reloaded for each
    micro-batch, so a new filter applies to the rows that arrive after it was saved.
    """

    input_columns = (*STUDY_COLUMNS, "landed_at")

    def __init__(self, spark: SparkSession, path: str, filters_path: str):
        super().__init__(spark, path)
        self.filters_path = filters_path
        schema = f"filter_id bigint, {KEY_COLUMN} string, first_landed_at timestamp"
        self.alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            schema,
            [KEY_COLUMN, "filter_id"],
            bucket_by=KEY_COLUMN,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        filters_df = self.spark.read.schema(FILTER_STATES_SCHEMA).parquet(
            self.filters_path
        )
        valid_df = repartition_if_needed(batch_df).dropna(subset=KEY_COLUMN)
        matches_df = match_saved_filters(
            valid_df, filters_df, keep=[KEY_COLUMN, "landed_at"]
        )
        first_matches_df = matches_df.groupBy("filter_id", KEY_COLUMN).agg(
            F.min("landed_at").alias("first_landed_at")
        )
        reverse_time_order = [-unix_micros("first_landed_at")]
        self.alerts.upsert_newer(first_matches_df, reverse_time_order, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
