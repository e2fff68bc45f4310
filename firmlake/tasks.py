"""Helpers for the few steps that run Python inside Spark tasks."""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so it doesn't need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def add_arrow_columns(
    df: DataFrame,
    columns_ddl: str,
    compute_columns: Callable[[pa.RecordBatch], Iterable],
) -> DataFrame:
    """Append the columns in ``columns_ddl`` (e.g. ``"size int, name string"``), computed per Arrow batch.

    Unlike a UDF, ``compute_columns`` isn't re-evaluated when a filter references its output.
    """
    added_schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for field, values in zip(arrow_schema, compute_columns(batch), strict=True):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    return df.mapInArrow(append_columns, StructType([*df.schema, *added_schema]))


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and a path within it."""
    scheme, separator, path = location.partition("://")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(path, safe='/:@')}"
    )


register_pickle_by_value(__name__)
