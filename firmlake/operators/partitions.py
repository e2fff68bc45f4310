"""Helpers for estimating DataFrame size and tuning partitioning."""

from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from firmlake.tasks import open_filesystem

# Typical maximum Parquet row group size. An input with this many bytes per core has enough row groups.
_ROW_GROUP_BYTES = 128 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For stored tables it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_stored_rows(df: DataFrame) -> int:
    """Count the rows in a small DataFrame's input files from their Parquet footers, falling back to ``count()``."""
    footers = [_read_parquet_footer(file) for file in df.inputFiles()]
    return (
        df.count()
        if any(footer is None for footer in footers)
        else sum(footer.num_rows for footer in footers)
    )


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work, but only if it would leave most cores idle.

    Spark splits Parquet files only at row group boundaries, and many writers put a million rows in one group.
    Streams are always repartitioned because their micro-batch size isn't known in advance.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(num_cores)
    is_small = estimated_bytes(df) < num_cores * _ROW_GROUP_BYTES
    if (
        is_small
        and 2 * sum(map(_count_row_groups, df.inputFiles()[:num_cores])) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def _count_row_groups(file: str) -> int:
    """Return the number of row groups in a file, or 1 if Arrow can't open it as Parquet."""
    footer = _read_parquet_footer(file)
    return 1 if footer is None else footer.num_row_groups


def _read_parquet_footer(file: str) -> pq.FileMetaData | None:
    try:
        filesystem, path = open_filesystem(unquote(file))
        return pq.read_metadata(path, filesystem=filesystem)
    except (OSError, pa.ArrowException):
        return None
