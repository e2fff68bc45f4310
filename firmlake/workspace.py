"""Manage scratch storage for intermediate results and default output locations.

Everything is stored in the shared folder set by ``spark.checkpoint.dir``, so it survives the loss of
any executor.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Controls whether a successful write creates a _SUCCESS file.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

# Maps each DataFrame returned by materialize() in this process to its scratch path.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new output path under the shared folder."""
    return output.rstrip("/") if output else _new_folder_path(spark, "output")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    scope_dir = _scope_folder.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else _new_folder_path(spark, "scratch")
    )


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, using ``spark`` if given or else its own session.

    Besides truncating the lineage, this gives the planner accurate size statistics, so downstream joins
    broadcast the result only if it is actually small.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.option(SUCCESS_MARKER_OPTION, False).parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def materialize_with_metrics(frame: DataFrame, *metric_exprs: str) -> tuple:
    """Like :func:`materialize`, but also return the values of SQL aggregates observed during the write."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metric_exprs))]
    materialized_df = materialize(
        frame.observe(
            observation,
            *(F.expr(sql).alias(name) for sql, name in zip(metric_exprs, names)),
        )
    )
    return materialized_df, *(observation.get[name] for name in names)


def materialize_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_metrics(frame, "count(*)")


def drop_scratch_tables(*materialized_dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Accepts only DataFrames returned by :func:`materialize`."""
    for frame in materialized_dfs:
        filesystem, path = _resolve_hadoop_path(
            frame.sparkSession, _scratch_tables.pop(frame)
        )
        filesystem.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated folder and delete it on exit.

    DataFrames materialized inside the block can't be used after it exits.
    """
    scope_dir = _new_folder_path(spark, "scratch")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem, path = _resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(path, True)


def path_exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists, on any file system that Spark can read."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def list_subfolders_containing(
    spark: SparkSession, location: str, file_name: str
) -> list[str]:
    """Return the sorted names of the subfolders that contain ``file_name``."""
    filesystem, pattern = _resolve_hadoop_path(
        spark, re.sub(r"[][\\{}*?]", r"\\\g<0>", location) + f"/*/{file_name}"
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(pattern) or ()
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.create(path, False).close()


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a folder to ``target``, which must not already exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if path_exists(spark, target) or not filesystem.rename(
        path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"{location} can't be renamed to {target}")


def _new_folder_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/firmlake/{purpose}/{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
