"""Builders for small synthetic test datasets. Unspecified columns default to null."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialhouse.sources.inputs import INPUT_SCHEMAS, input_path

REFERENCE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after the start of 2025."""
    return REFERENCE_TIME + timedelta(days=offset_days)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    table = make_arrow_table(schema, rows)
    return SparkSession.active().createDataFrame(table, StructType.fromDDL(schema))


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), input_path(data_dir, name)
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns) -> list:
    """Collect rows in the DataFrame's existing order, as tuples or as scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def sort_nulls_first(rows) -> list:
    def sort_key(row):
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else [row])
        ]

    return sorted(rows, key=sort_key)


def values(df: DataFrame, *columns) -> list:
    """Collect rows with :func:`collect_sorted`, then sort them by value, nulls first."""
    return sort_nulls_first(collect_sorted(df, *columns))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def trial(nct_id, at: float = -1, **attributes) -> dict:
    return {"nct_id": nct_id, "_loaded_at": day(at), **attributes}


def make_load_row(load_id, row_no, nct_id, at=None, landed=None, **attributes) -> dict:
    """Build a load row. The load day defaults to ``load_id`` and the landing day to the load day."""
    at = load_id if at is None else at
    row_key = {"load_id": load_id, "row_no": row_no}
    landed_at = day(at if landed is None else landed)
    return {**trial(nct_id, at, **attributes), **row_key, "landed_at": landed_at}


def load_run(load_id, at=None, search_id=1, **settings) -> dict:
    loaded_at = day(load_id if at is None else at)
    run = {
        "load_id": load_id,
        "search_id": search_id,
        "attempt": 1,
        "loaded_at": loaded_at,
    }
    return {**run, **settings}


def study(nct_id, title=None, **modules) -> dict:
    identification = {"nctId": nct_id, "briefTitle": title}
    return {"protocolSection": {"identificationModule": identification, **modules}}


def make_page(load_id, page_no, *studies, envelope=None, **columns) -> dict:
    body = json.dumps({"studies": list(studies), **(envelope or {})})
    page_key = {"load_id": load_id, "page_no": page_no}
    return {
        **page_key,
        "http_status": 200,
        "body": body,
        "landed_at": day(load_id),
        **columns,
    }


def saved_filter(filter_id, **choices) -> dict:
    return {"filter_id": filter_id, "as_of": day(14).date(), **choices}
