"""Helpers for comparing a query's result with its DuckDB reference SQL."""

import importlib
import json
import math

import duckdb
import pyarrow as pa

from trialhouse.queries.catalog import all_queries
from trialhouse.sources.inputs import INPUT_SCHEMAS, input_path

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
    return getattr(module, query_name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    rows = table.to_pylist()
    for row in rows:
        if "study" in row:
            row["study"] = json.dumps(json.loads(row["study"]), sort_keys=True)

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got!r} != {wanted!r}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(spark, query_name: str, data_dir) -> int:
    """Assert that the query's result matches its reference SQL, and return the row count."""
    actual = QUERIES[query_name](spark, str(data_dir)).toArrow()
    assert_same_table(actual, run_sql(get_reference_sql(query_name), data_dir))
    return actual.num_rows


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
