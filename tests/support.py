"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom import schema
from orderloom.schema import BATCH_RECORDS, FOLLOWUP_REVIEWS, SOURCE_TABLES, Table

ALL_TABLES = (*SOURCE_TABLES, BATCH_RECORDS, FOLLOWUP_REVIEWS)

_ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.INT: pa.int32(),
    schema.BIGINT: pa.int64(),
    schema.DOUBLE: pa.float64(),
    schema.MONEY: pa.decimal128(10, 2),
    schema.TIMESTAMP: pa.timestamp("us"),
    schema.DATE: pa.date32(),
}


def arrow_table(table: Table, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or sequences of leading column values.

    Omitted values are null. Amounts, dates and timestamps may be given as strings.
    """
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    columns = {}
    for field in table.fields:
        values = [row.get(field.name) for row in records]
        string_array = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        columns[field.name] = string_array.cast(_ARROW_TYPES[field.type])
    return pa.table(columns)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping | Sequence]]
) -> str:
    """Write all source tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        table_data = arrow_table(table, rows_by_table.get(table, ()))
        pq.write_table(
            table_data, data_dir / f"{table.name}.parquet", row_group_size=2_000
        )
    return str(data_dir)


def batch_rows(*files: tuple[date, Table, Sequence[str]]) -> list[tuple]:
    """Build `batch_records` rows from one (load date, table, record texts) tuple per file."""
    records = [
        (load_date, table.name, ",".join(table.columns), text)
        for load_date, table, texts in files
        for text in texts
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.6g}" if isinstance(value, float) else str(value))
        for value in row
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that rows match as multisets, or in order if `ordered`. Floats are compared with a rounding tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_table_scans(df: DataFrame, table: Table) -> int:
    return get_query_plan(df).count(f"/{table.name}.parquet]")
