"""Helpers for comparing Spark results against DuckDB by column names, types and values."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement over the tables that exist in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples, with timestamps in UTC."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_schema_signature(actual) == _get_schema_signature(
        expected
    ), f"{_get_schema_signature(actual)} != {_get_schema_signature(expected)}"
    # Comparing large results in Python is slow, so fall back to it only for float tolerance and readable failures.
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_list(field.type)
    ]
    if actual.cast(expected.schema).sort_by(sort_keys) != expected.sort_by(sort_keys):
        assert_same_rows(actual, to_tuples(expected))


def assert_same_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""
    actual = sorted(to_tuples(result), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value:.6g}" if isinstance(value, float) else str(value) for value in row
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
