"""List a directory tree in parallel on the executors.

Spark's ``binaryFile`` source would collect the entire listing on the driver. It also skips empty files,
which are exactly what an interrupted download leaves behind.
"""

import os
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.operators.grouping import union_by_name
from firmlake.tasks import open_filesystem, register_pickle_by_value
from firmlake.workspace import materialize_with_metrics

register_pickle_by_value(__name__)

_FIELDS = {
    "dir_path": pa.string(),
    "file_name": pa.string(),
    "size_bytes": pa.int64(),
    "modified_at": pa.timestamp("us", "UTC"),
}
_ENTRY_SCHEMA = from_arrow_schema(pa.schema(_FIELDS))
_BATCH_ROWS = 10_000


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list ``root``, returning ``dir_path``, ``file_name``, ``size_bytes`` and ``modified_at``.

    Each subfolder gets its own row with a null name and size. Folders at the same depth are listed in parallel.
    Mounted file systems return only names and need an extra stat call per file, so the names are streamed
    and the stat calls are distributed across tasks. The result is empty if ``root`` doesn't exist.
    """
    levels = []
    num_partitions = spark.sparkContext.defaultParallelism
    has_subfolders = True
    folders = spark.range(1, numPartitions=1).select(
        F.lit(root.rstrip("/") + "/").alias("dir_path")
    )
    while has_subfolders:
        entries = (
            folders.mapInArrow(_list_folders, _ENTRY_SCHEMA)
            .repartition(num_partitions)
            .mapInArrow(_fetch_file_metadata, _ENTRY_SCHEMA)
        )
        level, has_subfolders = materialize_with_metrics(
            entries, "count_if(file_name IS NULL)"
        )
        levels.append(level)
        folders = (
            level.where("file_name IS NULL")
            .select("dir_path")
            .repartition(num_partitions)
        )
    return union_by_name(*levels)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["dir_path"].to_pylist():
            filesystem, path = open_filesystem(folder)
            if not isinstance(filesystem, fs.LocalFileSystem):
                yield from _to_record_batches(
                    _iter_entries(
                        folder, filesystem, fs.FileSelector(path, allow_not_found=True)
                    )
                )
            elif os.path.isdir(path):
                with os.scandir(path) as entries:
                    yield from _to_record_batches(
                        (folder, entry.name, None, None) for entry in entries
                    )


def _fetch_file_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the missing metadata for entries that were listed by name only."""
    for batch in batches:
        needs_metadata = (
            pc.field("file_name").is_valid() & pc.field("size_bytes").is_null()
        )
        yield from pa.table(batch).filter(~needs_metadata).to_batches()
        incomplete_entries = (
            pa.table(batch).filter(needs_metadata).sort_by("dir_path").to_pylist()
        )
        for folder, entries in groupby(incomplete_entries, itemgetter("dir_path")):
            filesystem, path = open_filesystem(folder)
            yield from _to_record_batches(
                _iter_entries(
                    folder, filesystem, [path + entry["file_name"] for entry in entries]
                )
            )


def _iter_entries(
    folder: str,
    filesystem: fs.FileSystem,
    paths_or_selector: fs.FileSelector | list[str],
) -> Iterator[tuple]:
    for file_info in filesystem.get_file_info(paths_or_selector):
        if file_info.type == fs.FileType.Directory:
            yield f"{folder}{file_info.base_name}/", None, None, file_info.mtime
        elif file_info.type == fs.FileType.File:
            yield folder, file_info.base_name, file_info.size, file_info.mtime


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(_FIELDS)))
