"""A versioned Parquet table with atomic overwrite, append and merge.

Overwriting plain Parquet deletes the old data before writing the new data, so a job can't read the
table it is replacing. Here, each write goes to a new numbered subfolder and is committed only when
Spark adds the ``_SUCCESS`` marker. Readers therefore never see partial writes, and no files are ever
deleted. Concurrent writers are not supported.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.operators.joins import skew_join
from firmlake.workspace import (
    SUCCESS_MARKER_OPTION,
    list_child_names,
    list_subfolders_containing,
)

# Number of merges or appended batches that can accumulate before compaction into a new full snapshot.
MERGES_BEFORE_COMPACTION = 16
BATCHES_BEFORE_COMPACTION = 256

_FULL, _MERGE, _BATCH = "full", "merge", "batch"

_log = logging.getLogger(__name__)


@dataclass
class VersionedTable:
    """A versioned table at ``path``. If ``schema`` is set, it reads as empty before the first write.

    If ``sorted_by`` is set, files are sorted by that column so that filters on it benefit from data skipping.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    sorted_by: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.schema = df.schema
        return self._scan([self._write(df, _FULL)])

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` idempotently, skipping the write if the ``batch`` ID is already committed."""
        if not self.has_batch(batch):
            active_versions = self._current()
            if len(active_versions) >= BATCHES_BEFORE_COMPACTION or any(
                name.endswith(_MERGE) for name in active_versions
            ):
                self.compact()
            self._write(df, f"{_BATCH}{batch}")
        self.schema = df.schema

    def has_batch(self, batch: int) -> bool:
        """Return whether the given batch ID has been committed."""
        return any(name.endswith(f"-{_BATCH}{batch}") for name in self._finished())

    def merge(
        self, df: DataFrame, keys: Sequence[str], delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``, replacing all matching rows, and delete existing rows with keys in ``delete``.

        Only the changes are written (merge-on-read), so the write cost is independent of the table size.
        The merge is idempotent.
        """
        active_versions = self._current()
        if not active_versions:
            self.overwrite(df)
            return
        changes = df.withColumn("_keep", F.lit(True))
        if delete is not None:
            tombstones = delete.select(*keys, F.lit(False).alias("_keep"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        # Store the merge keys in column metadata so that readers don't have to supply them.
        version = F.lit(self._next_number()).alias(
            "_version", metadata={"keys": list(keys)}
        )
        self._write(changes.select("*", version), _MERGE)
        self.schema = df.schema
        if (
            sum(name.endswith(_MERGE) for name in active_versions) + 1
            >= MERGES_BEFORE_COMPACTION
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single full snapshot that any Parquet reader can use."""
        self.overwrite(self.read())

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by ``key_filter``, which must reference only key columns."""
        active_versions = self._current()
        if not active_versions and self.schema is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        merge_versions = [name for name in active_versions if name.endswith(_MERGE)]
        base = self._scan(
            [name for name in active_versions if not name.endswith(_MERGE)]
        ).where(key_filter)
        if not merge_versions:
            return base
        changes = self.spark.read.parquet(*self._paths(merge_versions)).where(
            key_filter
        )
        # Wrap the keys in a struct to make the joins null-safe.
        join_key = F.struct(*changes.schema["_version"].metadata["keys"]).alias("_key")
        changes = changes.select("*", join_key)
        latest_versions = changes.groupBy("_key").agg(
            F.max("_version").alias("_version")
        )
        if len(merge_versions) > 1:
            changes = skew_join(
                changes, latest_versions, ["_key", "_version"], "left_semi"
            )
        unchanged_rows = skew_join(
            base.select("*", join_key), latest_versions, "_key", "left_anti"
        )
        return unchanged_rows.select(base.columns).union(
            changes.where("_keep").select(base.columns)
        )

    def current_folders(self) -> list[str]:
        """Return the paths of the versions that make up the current table state, oldest first."""
        return self._paths(self._current())

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded versions, which a retention policy can delete."""
        active_versions = self._current()
        return self._paths(
            [
                name
                for name in self._versions()
                if active_versions and name < active_versions[0]
            ]
        )

    def _current(self) -> list[str]:
        """Return the committed versions from the latest full snapshot onward."""
        active_versions = []
        for name in reversed(self._finished()):
            active_versions.insert(0, name)
            if name.endswith(_FULL):
                break
        return active_versions

    def _versions(self) -> list[str]:
        return [
            name
            for name in list_child_names(self.spark, self.path)
            if name.partition("-")[0].isdigit()
        ]

    def _finished(self) -> list[str]:
        return list_subfolders_containing(self.spark, self.path, "_SUCCESS")

    def _next_number(self) -> int:
        return (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )

    def _paths(self, version_names: list[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in version_names]

    def _scan(self, version_names: list[str]) -> DataFrame:
        return self.spark.read.load(
            self._paths(version_names), format="parquet", schema=self.schema
        )

    def _write(self, df: DataFrame, kind: str) -> str:
        version_name = f"{self._next_number():08d}-{kind}"
        if self.sorted_by:
            df = df.hint("rebalance", self.sorted_by).sortWithinPartitions(
                self.sorted_by
            )
        df.write.option(SUCCESS_MARKER_OPTION, True).parquet(
            f"{self.path}/{version_name}"
        )
        _log.info("Wrote %s/%s", self.path, version_name)
        return version_name
