"""Helpers for reading, writing and comparing tables and query results as lists of dicts."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ampyard.sources.tables import OPTIONAL_TABLES, SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if name not in OPTIONAL_TABLES]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema. Missing columns are written as null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name in {*INPUT_TABLES, *tables}:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def run_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        columns = list(result.columns)
        return [dict(zip(columns, row)) for row in result.fetchall()]


def group_rows(rows: list[dict], *columns: str) -> dict:
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(columns) > 1 else key[0]].append(row)
    return groups


def pick(rows: list[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    if isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected
