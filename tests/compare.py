"""Helpers for comparing results with floating-point tolerance, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.schemas import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual)
    ) ^ set(_column_types(expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def collect_as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping the first column to the second, or to a tuple of the remaining columns."""
    rows = (df.select(*columns) if columns else df).collect()
    assert len({row[0] for row in rows}) == len(rows), "a key repeats"
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return explain_plan(df)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("\n+- == Initial Plan ==")[0]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("<")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda field: field.type == pa.float64())
    ]
    return list(zip(*table.sort_by(sort_keys).to_pydict().values()))


def _is_close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1.1e-8)
    return (
        isinstance(a, list | tuple)
        and type(a) is type(b)
        and len(a) == len(b)
        and all(map(_is_close, a, b))
    )
