"""Helpers for writing and reading small test data lakes without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.sources.schemas import SCHEMAS


def write_lake(root: Path, tables: dict[str, list[dict]]) -> str:
    """Write every lake table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        add_file(root, name, tables.get(name, []))
    return str(root)


def add_file(root: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(root) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_table_rows(root: Path | str, table_name: str) -> list[dict]:
    """Return all rows of a table as dictionaries."""
    return pq.read_table(Path(root) / f"{table_name}.parquet").to_pylist()
