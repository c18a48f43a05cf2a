"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hindscore import schemas


def table_folder(name: str) -> str:
    """Return the path of a sample table folder under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the folder's tables and return an Arrow table."""
    return database(folder).sql(sql).to_arrow_table()


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a standard table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with a standard table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _in_order(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats rounded to ignore differences from summation order."""
    non_float_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    sort_keys = [
        column for column in non_float_columns if not pa.types.is_nested(column.type)
    ]
    sort_keys += [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    names = [str(index) for index in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, names), [(name, "ascending") for name in names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _in_order(actual), _in_order(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        is_equal = pc.equal(actual_col, expected_col)
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        is_equal = pc.or_(
            pc.fill_null(pa.array(is_equal, pa.bool_()), False),
            pc.and_(actual_col.is_null(), expected_col.is_null()),
        )
        index = pc.index(is_equal, False).as_py()
        assert (
            index < 0
        ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Execute the DataFrame and count the rows scanned from a table's Parquet files, before row filtering."""

    def find_scans(node) -> list:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return find_scans(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        if name.startswith("Scan parquet"):
            return (
                [node]
                if table_name in node.relation().location().rootPaths().toString()
                else []
            )
        children = node.children()
        return [
            scan
            for index in range(children.size())
            for scan in find_scans(children.apply(index))
        ]

    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan()
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in find_scans(plan)
    )
