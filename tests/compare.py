"""Helpers for comparing a report's output with its reference SQL query, run in DuckDB."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from firstcart.sources.tables import SCHEMAS


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if ``df`` has already been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_column_scans(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the file scans in its final plan that read ``column``."""
    df.collect()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    return len(re.findall(rf"FileScan parquet \[[^]]*\b{column}#", final_plan))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by all columns except floating-point ones."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [map(_to_hashable, column.to_pylist()) for column in table.columns]
    sort_indices = [
        n
        for n, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        zip(*columns), key=lambda row: [_sort_key(row[n]) for n in sort_indices]
    )


def _to_hashable(value):
    return tuple(value) if isinstance(value, list) else value


def _sort_key(value) -> tuple:
    return value is not None, repr(value) if isinstance(value, tuple) else value


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, including duplicates. Floats use a tolerance."""
    actual = actual.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; "
            f"unexpected: {list(extra)[:3]}; missing: {list(missing)[:3]}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _rows_match(got: tuple, wanted: tuple) -> bool:
    return got == wanted or all(map(_values_match, got, wanted))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
