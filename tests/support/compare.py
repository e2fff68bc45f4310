"""Compare results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(lake_path: Path | str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the lake's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(lake_path).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(lake_path: Path | str, sql: str) -> list[tuple]:
    """Return the query result as a sorted list of tuples."""
    return sort_rows(
        zip(*(column.to_pylist() for column in run_sql(lake_path, sql).columns))
    )


def assert_same_as_sql(frame: DataFrame, lake_path: Path | str, sql: str) -> int:
    """Assert that schema and rows match the query result (floats within tolerance) and return the row count."""
    expected = run_sql(lake_path, sql)
    assert (
        frame.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    (actual_rows, actual_floats), (expected_rows, expected_floats) = _split(
        frame.toArrow()
    ), _split(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-12)
    return expected.num_rows


def executed_plan(frame: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final AQE plan."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _split(table: pa.Table) -> tuple[Counter, list[float]]:
    """Return a multiset of rows without their float columns, and the float values in sorted row order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    rows = sorted(
        (
            repr([value for name, value in row.items() if name not in float_columns]),
            [row[name] for name in float_columns],
        )
        for row in table.to_pylist()
    )
    return Counter(row_key for row_key, _ in rows), [
        value for _, values in rows for value in values
    ]
