"""Publish full table snapshots to a fixed path that any reader can open.

Spark's built-in overwrite deletes the old data before writing the new data. This module instead stages the new
version next to the table, in ``_history/<name>``, and swaps it in with two renames. The previous version is kept
there for rollback; nothing is deleted. Concurrent writers are not supported.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmlake.workspace import list_child_names, create_marker, path_exists, rename

# Marks a folder as fully written by this module. Readers ignore file names that start with an underscore.
_MARKER = "_PUBLISHED"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedTable:
    """A table published at ``path`` in a self-describing ``format``, such as Parquet or ORC."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether a version has been published, first completing any interrupted swap."""
        version = self._last_number()
        if self._is_edition(self._staged(version)) and path_exists(
            self.spark, self._retired(version)
        ):
            rename(self.spark, self._staged(version), self.path)
        return self._is_edition(self.path)

    def read(self) -> DataFrame:
        """Read the current version using only the path and format, as an external reader would."""
        return self.spark.read.load(self.path, self.format)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table with ``df``, which may be derived from its current data, and read it back.

        Raises :class:`FileExistsError` without modifying the folder if it is non-empty and not a published version.
        """
        if not self.exists() and list_child_names(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files that weren't published here"
            )
        version = self._last_number() + 1
        df.write.save(
            self._staged(version), self.format, partitionBy=list(partition_by) or None
        )
        create_marker(self.spark, f"{self._staged(version)}/{_MARKER}")
        if path_exists(self.spark, self.path):
            rename(self.spark, self.path, self._retired(version))
        rename(self.spark, self._staged(version), self.path)
        self.spark.catalog.refreshByPath(self.path)
        _log.info("Published %s", self.path)
        # Partitioned tables need an explicit schema: partition folders carry no types, and an empty table has none.
        return self.spark.read.load(
            self.path, self.format, df.schema if partition_by else None
        ).select(df.columns)

    def earlier_editions(self) -> list[str]:
        """Return the paths of previous versions, oldest first, for rollback or retention cleanup."""
        names = list_child_names(self.spark, self._history)
        return [f"{self._history}/{name}" for name in names if name.endswith("-before")]

    @property
    def _history(self) -> str:
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}_history/{name}"

    def _last_number(self) -> int:
        prefixes = (
            name.partition("-")[0]
            for name in list_child_names(self.spark, self._history)
        )
        return max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0)

    def _staged(self, version: int) -> str:
        return f"{self._history}/{version:08d}-next"

    def _retired(self, version: int) -> str:
        return f"{self._history}/{version:08d}-before"

    def _is_edition(self, folder: str) -> bool:
        return path_exists(self.spark, f"{folder}/{_MARKER}")


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), format: str = "parquet"
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    return PublishedTable(df.sparkSession, path, format).replace(df, partition_by)
