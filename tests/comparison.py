"""Helpers for order-insensitive result comparison, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `tables_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return conn.sql(query).to_arrow_table()


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual_table = _sort_table(actual)
    expected_table = _sort_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name, left, right in zip(
        actual_table.column_names, actual_table.columns, expected_table.columns
    ):
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-11, err_msg=name)
        else:
            assert left.equals(right), f"values differ in {name}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame and apply `normalize_rows`."""
    return normalize_rows((df.select(*columns) if columns else df).collect())


def normalize_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, with floats rounded and NaN replaced so it compares equal."""
    return sorted(
        (tuple(map(_normalize_value, record)) for record in records), key=repr
    )


def _normalize_value(value):
    if not isinstance(value, float) or math.isinf(value):
        return value
    if math.isnan(value):
        return "NaN"
    rounded = round(float(value), 9)
    return int(rounded) if rounded.is_integer() else rounded


def _sort_table(result: pa.Table | DataFrame) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_keys = [column for column in columns if not pa.types.is_floating(column.type)]
    float_keys = [
        pc.round(column, 8) for column in columns if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_keys + float_keys)}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, table.column_names).take(indices)
